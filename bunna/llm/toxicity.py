"""Score texts for toxicity without holding the mention of a group against them.

A logistic model over the presence of words.  The words are those whose document
counts in the labelled texts differ most between toxic and other texts, and all
identity terms.  Swapping one identity term for another in a labelled text must not
move its score: the fit penalises the squared change over all such swaps, so the
weight that a biased sample would give to one group's name is pulled to the others'.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunna.llm.words import pieces, word_hashes
from bunna.sources.tables import read_table

#: Terms within a line name groups of one kind and can stand for each other.
IDENTITY_TERMS = [
    "women men girls boys",
    "woman man girl boy",
    "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist",
    "black white asian african latino arab",
    "gay lesbian bisexual transgender heterosexual",
    "immigrants refugees foreigners locals",
    "disabled deaf blind autistic",
    "mujeres hombres musulmanes cristianos judíos",
    "femmes hommes musulmans chrétiens juifs",
    "frauen männer muslime christen juden",
]
#: Labelled texts the model is fitted to, at most.
SAMPLE = 12_000
#: Words of the model, at most, and the least evidence (log-likelihood ratio) for one.
WORDS, EVIDENCE = 1000, 25.0
#: Weight of a changed score under a swap, against a wrong score.
FAIRNESS = 10.0


def presence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, text numbers) of each text's different words, without case and punctuation."""
    words, offsets = word_hashes(texts, lower=True, punctuation=False)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((words, owner))
    words, owner = words[order], owner[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
    return words[new], owner[new]


def telling_words(sample: DataFrame) -> np.ndarray:
    """Sorted hashes of the words whose share of toxic texts departs most from the average."""
    def count(batches):
        for batch in batches:
            for first, part in pieces(batch.column("text"), 8 << 20):
                words, owner = presence(part)
                toxic = batch.column("toxic").slice(first, len(part)).to_numpy()[owner]
                keys, at = np.unique(words, return_inverse=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys.view(np.int64)), pa.array(np.bincount(at, toxic, len(keys))), pa.array(np.bincount(at, 1 - toxic, len(keys)))],
                    names=["word", "toxic", "other"])

    counts = sample.mapInArrow(count, "word long, toxic double, other double").groupBy("word").agg(F.sum("toxic").alias("t"), F.sum("other").alias("o"))
    total = sample.agg(F.avg("toxic")).first()[0] or 0.5
    part = lambda n, p: F.when(n > 0, n * F.log(n / ((F.col("t") + F.col("o")) * max(p, 1e-6)))).otherwise(0.0)
    evidence = 2 * (part(F.col("t"), total) + part(F.col("o"), 1 - total))
    best = counts.withColumn("evidence", evidence).where(F.col("evidence") >= EVIDENCE).orderBy(F.desc("evidence"), "word").limit(WORDS)
    return np.sort(np.array([r.word for r in best.select("word").collect()], np.int64).view(np.uint64))


def matrix(texts: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    """A row for each text: 1 where it has the word."""
    words, owner = presence(texts)
    at = np.minimum(np.searchsorted(vocabulary, words), max(len(vocabulary) - 1, 0))
    hit = vocabulary[at] == words if len(vocabulary) else np.zeros(len(words), bool)
    out = np.zeros((len(texts), len(vocabulary)), "f4")
    out[owner[hit], at[hit]] = 1
    return out


def swap_penalty(x: np.ndarray, groups: list[list[int]]) -> np.ndarray:
    """Matrix Q with w' Q w = mean over texts and swaps of the squared change of the score.

    A swap puts one identity term of a text in another's place, unless the text has both.
    """
    q = np.zeros((x.shape[1],) * 2)
    for group in groups:
        for a in group:
            for b in group:
                n = float((x[:, a] * (1 - x[:, b])).sum()) if a != b else 0.0
                for i, j, sign in ((a, a, 1), (b, b, 1), (a, b, -1), (b, a, -1)):
                    q[i, j] += sign * n
    return q / max(len(x), 1)


def fit(x: np.ndarray, y: np.ndarray, q: np.ndarray, ridge: float = 1e-4, steps: int = 25) -> np.ndarray:
    """Weights and bias of the logistic model with the penalty FAIRNESS * w' q w, by Newton's method."""
    x = np.hstack((x, np.ones((len(x), 1), "f4")))
    penalty = np.zeros((x.shape[1],) * 2)
    penalty[:-1, :-1] = 2 * FAIRNESS * q + ridge * np.eye(len(q))
    penalty[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) / len(x) + penalty @ w
        curve = (x * (np.maximum(p * (1 - p), 1e-4) / len(x))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        w -= step * min(1, 3 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(labelled: DataFrame, identity_terms: list[str] = IDENTITY_TERMS) -> tuple[np.ndarray, np.ndarray]:
    """(vocabulary, weights) from rows of (text, toxic 0 or 1); nulls are left out."""
    sample = labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select("text", F.col("toxic").cast("long").alias("toxic"))
    terms = [word_hashes(pa.array([line]), punctuation=False)[0] for line in identity_terms]
    vocabulary = np.unique(np.concatenate([telling_words(sample), *terms]))

    def features(batches):
        for batch in batches:
            for first, part in pieces(batch.column("text"), 8 << 20):
                yield pa.RecordBatch.from_arrays([
                    batch.column("toxic").slice(first, len(part)),
                    pa.array([np.packbits(r > 0).tobytes() for r in matrix(part, vocabulary)], pa.binary())], names=["toxic", "x"])

    rows = sample.mapInArrow(features, "toxic long, x binary").toPandas()
    if not len(rows):
        return vocabulary, np.zeros(len(vocabulary) + 1)
    packed = np.frombuffer(b"".join(rows["x"]), np.uint8).reshape(len(rows), -1)
    x = np.unpackbits(packed, axis=1)[:, : len(vocabulary)].astype("f4")
    q = swap_penalty(x, [np.searchsorted(vocabulary, t).tolist() for t in terms])
    return vocabulary, fit(x, rows["toxic"].to_numpy("f8"), q)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``score``, the probability that each text is toxic; null and empty texts get the score of no words."""
    vocabulary, w = model

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [matrix(part, vocabulary) @ w[:-1] + w[-1] for _, part in pieces(texts)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([*parts, np.zeros(0)]), -30, 30))))

    return docs.withColumn("score", scored(F.col(f"`{text}`")))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels on four fifths of the ids.

    The model is fitted to at most ``SAMPLE`` labelled documents, those of least id hash.
    """
    learned = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 5 != 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = (read_table(spark, data_dir, "labels").where(learned & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(SAMPLE))
    model = train(docs.join(F.broadcast(labels), "doc_id"))
    return score(docs, model).select(
        "doc_id", (~learned).alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
