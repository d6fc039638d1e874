"""Tell the language of texts in two steps: first its family, then the language in it.

Texts are compared by their letter sequences of two and three bytes.  A linear support vector
machine for each pair of families picks the family; within it, one for each pair of
languages separates the close relatives.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bunna.llm.words import pieces
from bunna.sources.tables import read_table

#: Families of common languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"],
    "indo-aryan": ["hi", "ur", "bn", "mr", "ne", "pa", "gu"],
    "turkic": ["tr", "az", "kk", "uz", "ky"],
    "finnic": ["fi", "et"],
    "baltic": ["lt", "lv"],
}
UNKNOWN = "und"
FEATURES = 2048
#: Different texts that the machines are fitted to at most: of each language, and of all together.
#: With very many languages, each still has ``LEAST_SAMPLE``.
SAMPLE, ALL_SAMPLES, LEAST_SAMPLE = 1000, 20_000, 20


def letter_counts(texts: pa.Array) -> np.ndarray:
    """A row for each text: root of its share of each group of letter sequences; zeros without a letter."""
    texts = pa.array([t or "" for t in texts.to_pylist()], pa.large_string())
    sizes = np.array([len(t.as_buffer()) for t in texts]) + 1
    raw = np.frombuffer("\n".join([*texts.to_pylist(), ""]).encode(), np.uint8).copy()
    owner = np.repeat(np.arange(len(texts)), sizes)
    raw += np.uint8(32) * (raw - np.uint8(65) < 26)
    accented = np.flatnonzero((raw[1:] - np.uint8(0x80) < 0x1F) & (raw[:-1] == 0xC3)) + 1  # capitals from U+00C0 on
    raw[accented] += np.uint8(32)
    letter = (raw - np.uint8(97) < 26) | (raw >= 128)
    codes = np.where(letter, raw, 32).astype(np.uint32)
    counts = np.zeros(len(texts) * FEATURES)
    two = codes[:-1] << 8 | codes[1:]
    three = two[:-1] << 8 | codes[2:]
    for grams in (two, three):
        own = letter[: len(grams)]
        group = (grams[own] * np.uint32(0x9E3779B1)) >> np.uint32(21)
        counts += np.bincount(owner[: len(grams)][own] * FEATURES + group, minlength=len(counts))
    counts = np.sqrt(counts.reshape(-1, FEATURES))
    return (counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)).astype("f4")


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, steps: int = 200) -> np.ndarray:
    """Weights and bias of a linear support vector machine (squared hinge loss), y being 1 or -1."""
    x = np.hstack((x, np.ones((len(x), 1), "f4")))
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype("f4")
    w = ahead = np.zeros(x.shape[1], "f4")
    rate = 1 / (1 + 4 * cost)
    for k in range(steps):
        short = np.maximum(1 - y * (x @ ahead), 0)
        new = ahead - rate * (ahead - 2 * cost * x.T @ (share * y * short))
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


def fit_choice(x: np.ndarray, labels: np.ndarray) -> tuple[list[str], np.ndarray]:
    """One machine for each pair of labels."""
    names = sorted(set(labels.tolist()))
    machines = []
    for a, b in combinations(names, 2):
        own = (labels == a) | (labels == b)
        machines.append(fit_machine(x[own], np.where(labels[own] == a, 1, -1).astype("f4")))
    return names, np.array(machines, "f4").reshape(-1, x.shape[1] + 1)


def choose(x: np.ndarray, choice: tuple[list[str], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(number of the label with most won pairs, its mean confidence); margins break ties."""
    names, machines = choice
    won = np.zeros((len(x), len(names)))
    sure = np.zeros((len(x), len(names)))
    for (a, b), w in zip(combinations(range(len(names)), 2), machines):
        p = 1 / (1 + np.exp(-3 * (x @ w[:-1] + w[-1])))
        won[:, a] += p >= 0.5
        won[:, b] += p < 0.5
        sure[:, a] += p
        sure[:, b] += 1 - p
    best = (won + sure / (len(names) + 1)).argmax(1)
    return best, sure[np.arange(len(x)), best] / (len(names) - 1) if len(names) > 1 else np.ones(len(x))


def train(labelled: DataFrame) -> dict:
    """Fit the machines to rows of (text, lang); rows without a text or language are left out.

    Copies of a text count once.  Of each language, the ``SAMPLE`` texts of least hash are used, or fewer
    where the languages would together exceed ``ALL_SAMPLES``.  Every language is learned.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("key"))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")).collect()
    if not sizes:
        return {"families": None}
    each = max(LEAST_SAMPLE, min(SAMPLE, ALL_SAMPLES // len(sizes)))
    sizes = labelled.sparkSession.createDataFrame(sizes, "lang string, n long")
    share = (F.abs(F.col("key") % 1_000_000) + 0.5) / 1e6
    likely = known.join(F.broadcast(sizes), "lang").where(share * F.col("n") < 1.5 * each + 20).dropDuplicates(["lang", "key"])
    order = Window.partitionBy("lang").orderBy(F.abs(F.col("key") % 1_000_000), "key")
    some = likely.withColumn("place", F.row_number().over(order)).where(F.col("place") <= each).select("lang", "text")

    def features(batches):
        for batch in batches:
            for first, part in pieces(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), pa.array([x.tobytes() for x in letter_counts(part)], pa.binary())], names=["lang", "x"])

    rows = some.mapInArrow(features, "lang string, x binary").toPandas()
    x = np.frombuffer(b"".join(rows["x"]), "f4").reshape(-1, FEATURES)
    langs = rows["lang"].to_numpy(str)
    family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
    families = np.array([family_of.get(lang, lang) for lang in langs])
    return {"families": fit_choice(x, families),
            "languages": {f: fit_choice(x[families == f], langs[families == f]) for f in sorted(set(families.tolist()))}}


def predict(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, and so is every text if nothing was learned.
    """
    def names(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, score = np.full(len(x), UNKNOWN, object), np.zeros(len(x))
        if model["families"]:
            family, sure = choose(x, model["families"])
            for k in np.unique(family):
                own = family == k
                choice = model["languages"][model["families"][0][k]]
                best, close = choose(x[own], choice)
                found[own], score[own] = np.array(choice[0], object)[best], sure[own] * close
        return found, score

    @F.arrow_udf("struct<lang_pred string, score double>")
    def told(texts: pa.Array) -> pa.Array:
        parts = [names(letter_counts(part)) for _, part in pieces(texts)] or [(np.zeros(0, object), np.zeros(0))]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[0] for p in parts]), pa.string()), pa.array(np.concatenate([p[1] for p in parts]), pa.float64())],
            names=["lang_pred", "score"])

    has_letter = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("__told", told(F.col(f"`{text}`"))).withColumns({
        "lang_pred": F.when(has_letter, F.col("__told.lang_pred")).otherwise(UNKNOWN),
        "score": F.when(has_letter, F.col("__told.score")).otherwise(0.0)}).drop("__told")


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of those with a known one."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 5 == 0)
    model = train(docs.where(~F.col("held_out")).select("text", "lang"))
    return predict(docs.select("doc_id", "held_out", "text"), model).drop("text")
