"""Score texts with an interpolated modified Kneser-Ney word model of the corpus.

The model is a bigram model.  Its counts are gathered in two Spark passes over the
training texts and stored as sorted hash arrays that scoring tasks map into memory,
so neither the driver nor any task ever holds the whole model.

Every text is read as ``end w1 .. wn end``: the end of one text is the context of
the next one's first word.  With c(v w) the count of a pair, c(v) that of its first
word and a(w) the number of different words before w:

* P(w | v) = max(c(v w) - D(c(v w)), 0) / c(v) + b(v) * P(w)
* P(w) = max(a(w) - E(a(w)), 0) / pairs + share left over / (words + 1)

D and E are the three discounts of modified Kneser-Ney smoothing, for counts of 1, 2
and 3 or more, taken from the counts of counts.  b(v) is the share that the
discounts free in context v.  A word outside the training texts gets the uniform part.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunna.llm.hashtable import (
    MappedTable, merged, packed_schema, save_shard, shard_count, shard_rows, shared_folder, sum_by_key,
)
from bunna.llm.rows import passed_through
from bunna.llm.words import combine, pieces, word_hashes
from bunna.sources.tables import read_table

#: Stands for the end of a text among word hashes.
END = np.uint64(0x5851F42D4C957F2D)
#: Bytes of text whose words are counted or looked up together.
BLOCK_BYTES = 8 << 20

BIGRAM = {"times": "f4"}
WORD = {"times": "i8", "before": "f8", "once": "f8", "twice": "f8", "more": "f8"}


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets) of the lower-cased words of each text, then one end."""
    parts = [word_hashes(piece, lower=True) for _, piece in pieces(texts)]
    words = np.concatenate([h for h, _ in parts])
    counts = np.concatenate([np.diff(o) for _, o in parts])
    offsets = np.concatenate(([0], np.cumsum(counts + 1)))
    out = np.full(offsets[-1], END)
    out[np.arange(len(words)) + np.repeat(np.arange(len(counts)), counts)] = words
    return out, offsets


def contexts(hashes: np.ndarray) -> np.ndarray:
    """The word before each token; every first word follows an end."""
    return np.concatenate(([END], hashes[:-1]))


def discounts(counts_of_counts: list[float]) -> np.ndarray:
    """Discounts for counts 0, 1, 2 and 3 or more, from how many keys have count 1 to 4.

    Where a corpus is too small to have all four, the usual 0.5, 1 and 1.5 stand in.
    """
    n1, n2, n3, n4 = (float(n or 0) for n in counts_of_counts)
    if min(n1, n2, n3, n4) <= 0:
        return np.array([0, 0.5, 1, 1.5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for _, texts in pieces(batch.column(0), BLOCK_BYTES):
            hashes, _ = tokens(texts)
            yield contexts(hashes), hashes


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return [int(n) for n in np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]]


SUMMARY = "keys long, total long, n1 long, n2 long, n3 long, n4 long"


def _summary(keys: int, total: int, counts: np.ndarray) -> pa.Table:
    names = [c.split()[0] for c in SUMMARY.split(", ")]
    return pa.table({n: pa.array([v], pa.int64()) for n, v in zip(names, [keys, total, *_counts_of_counts(counts)])})


def train(texts: DataFrame, folder: str) -> dict:
    """Count the model of the one text column of ``texts`` into ``folder``; returns its totals."""
    spark = texts.sparkSession
    shards = shard_count(spark)

    def count_pairs(batches):
        for before, words in _blocks(batches):
            pairs, times = np.unique(combine(before, words), return_counts=True)
            yield shard_rows(pairs, {"times": times.astype("f4")}, shards)

    def save_pairs(key, rows):
        keys, values = merged(rows, BIGRAM)
        save_shard(f"{folder}/pairs", key[0].as_py(), {"keys": keys, **values})
        return _summary(len(keys), int(values["times"].sum(dtype="f8")), values["times"])

    def gather(mapper, columns, reducer):
        packed = texts.mapInArrow(mapper, packed_schema(columns))
        saved = packed.groupBy("shard").applyInArrow(reducer, SUMMARY)
        return saved.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in saved.columns)).first()

    for part in ("pairs", "words"):
        os.makedirs(f"{folder}/{part}", exist_ok=True)
    pairs = gather(count_pairs, BIGRAM, save_pairs)
    pair_discounts = discounts([pairs[f"n{i}"] for i in range(1, 5)])

    def count_words(batches):
        # Each of the c occurrences of a pair adds 1 / c, so a pair counts once in all.
        table = MappedTable(f"{folder}/pairs", shards, {"times": np.float32(1)})
        for before, words in _blocks(batches):
            times = table.find(combine(before, words))["times"].astype("f8")
            share = 1 / times
            zero = np.zeros(len(words))
            as_word = {"times": np.ones(len(words), "i8"), "before": share, "once": zero, "twice": zero, "more": zero}
            as_context = {"times": np.zeros(len(words), "i8"), "before": zero, "once": share * (times == 1),
                          "twice": share * (times == 2), "more": share * (times > 2)}
            both = {c: np.concatenate((as_word[c], as_context[c])) for c in WORD}
            keys, values = sum_by_key(np.concatenate((words, before)), both)
            yield shard_rows(keys, values, shards)

    def save_words(key, rows):
        keys, v = merged(rows, WORD)
        before = np.rint(v["before"])
        freed = np.rint([v["once"], v["twice"], v["more"]]).T @ pair_discounts[1:]
        save_shard(f"{folder}/words", key[0].as_py(), {
            "keys": keys, "times": v["times"], "before": before.astype("f4"),
            "freed": (freed / np.maximum(v["times"], 1)).astype("f4")})
        return _summary(len(keys), int(v["times"].sum()), before)

    words = gather(count_words, WORD, save_words)
    return {"folder": folder, "shards": shards, "tokens": words["total"], "words": words["keys"],
            "pairs": pairs["keys"], "pair_discounts": pair_discounts,
            "word_discounts": discounts([words[f"n{i}"] for i in range(1, 5)]),
            "word_counts_of_counts": [words[f"n{i}"] for i in range(1, 5)]}


SCORES = "n_tokens long, n_known long, base_score double, score double"


def score(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Replace the text column by its token counts and log10 probabilities.

    ``base_score`` is that of the add-one word model, ``score`` that of the Kneser-Ney
    model, ``n_known`` counts tokens of the training texts.  Null and empty texts are
    one end.  Other columns pass through, unless they have the
    name of a result.
    """
    keep = passed_through(docs, text, SCORES)
    docs = docs.select(text, *(F.col(f"`{f.name}`") for f in keep))
    folder, shards, n, v = model["folder"], model["shards"], model["tokens"], model["words"]
    d, e = model["pair_discounts"], model["word_discounts"]
    once, twice = model["word_counts_of_counts"][:2]
    left_over = (e[1] * once + e[2] * twice + e[3] * (v - once - twice)) / max(model["pairs"], 1) if v else 1.0

    def probabilities(batches):
        words = MappedTable(f"{folder}/words", shards, {"times": np.int64(0), "before": np.float32(0), "freed": np.float32(1)})
        pairs = MappedTable(f"{folder}/pairs", shards, {"times": np.float32(0)})
        for batch in batches:
            for first, texts in pieces(batch.column(0), BLOCK_BYTES):
                hashes, offsets = tokens(texts)
                own = words.find(np.concatenate(([END], hashes)))
                times, before = own["times"][1:], own["before"][1:].astype("f8")
                c = pairs.find(combine(contexts(hashes), hashes))["times"].astype("f8")
                alone = np.maximum(before - e[np.minimum(before, 3).astype(int)], 0) / max(model["pairs"], 1) + left_over / (v + 1)
                p = np.maximum(c - d[np.minimum(c, 3).astype(int)], 0) / np.maximum(own["times"][:-1], 1) + own["freed"][:-1] * alone
                sums = lambda x: pa.array(np.add.reduceat(x, offsets[:-1]))
                rows = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([
                    *rows.columns[1:], pa.array(np.diff(offsets)), sums((times > 0).astype("i8")),
                    sums(np.log10((times + 1) / (n + v + 1))), sums(np.log10(p)),
                ], names=[*(f.name for f in keep), "n_tokens", "n_known", "base_score", "score"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in keep]
    return docs.mapInArrow(probabilities, ", ".join([*columns, SCORES]))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of the documents.

    The documents whose CRC-32 of the id leaves 2 on division by 7 are held out of
    the training texts, so their scores show how the model does on unseen text.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 7 == 2).alias("held_out"), "text")
    model = train(docs.where(~F.col("held_out")).select("text"), shared_folder(spark, "word_model"))
    scored = score(docs, model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model["tokens"]).cast("long").alias("train_tokens"),
                         "base_score", "score")
