"""Spelling variants: words one edit apart, and the frequent form that each most likely stands for.

Letters are hashed to a few symbols, so that a word has a short list of one-edit
neighbours.  Joining these lists with the reduced words finds every pair that can be one
edit apart; the original spellings then decide.  Each pair is generated from one side
only: the longer word deletes a symbol, the one with the lower symbol replaces it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunna.llm.words import mix, pieces
from bunna.session import ensure_checkpoint_dir
from bunna.sources.tables import read_table

#: A letter's symbol is its code point modulo this number.
SYMBOLS = 8
#: Words of more letters are joined by a digest, as a row for each neighbour would repeat them too often.
LONG_WORD = 40

LETTERS = "A-Za-zÀ-ÿ"
_RUN = re.compile(f"[{LETTERS}]+")
#: A part of a long text that ends with a whole run of letters.
_PART = re.compile(rf"[\s\S]{{1,1000000}}[{LETTERS}]*")

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_LENGTH = np.uint64(0xD6E8FEB86659FD93)


def letter_runs(text: str) -> Counter:
    """How often each maximal run of letters occurs in a text; A-Z are lower-cased, other letters kept."""
    runs: Counter = Counter()
    for part in _PART.finditer(text.encode().lower().decode()):
        runs.update(_RUN.findall(part.group()))
    return runs


def word_counts(words: DataFrame, min_letters: int = 5, min_times: int = 3) -> DataFrame:
    """The sum of ``n`` for each ``word``; rare and short words are left out."""
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_times)


def neighbour_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(places of the words, keys, whether a key is the word's own) of the reduced words' one-edit neighbours.

    A key is a polynomial hash of a reduced word, so an edit changes it in one step
    whatever the length of the word.
    """
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    symbol = (codes % SYMBOLS).astype(np.uint64) + np.uint64(1)
    length = pc.utf8_length(words).to_numpy().astype(np.int64)
    ends = np.cumsum(length)
    word = np.repeat(np.arange(len(words)), length)
    place = np.arange(len(codes)) - (ends - length)[word]
    power = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(length.max(initial=0), _BASE, np.uint64))), dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(symbol * power[place], dtype=np.uint64)))
    start, whole = sums[ends - length], sums[ends] - sums[ends - length]
    key = lambda value, n: mix(value + n.astype(np.uint64) * _LENGTH)

    first_of_run = np.flatnonzero((place == 0) | (symbol != np.concatenate((symbol[:1], symbol[:-1]))))
    w = word[first_of_run]
    before = sums[first_of_run] - start[w]
    after = sums[ends[w]] - sums[first_of_run + 1]
    owners, keys = [np.arange(len(words)), w], [key(whole, length), key(before + after * _BASE_INVERSE, length[w] - 1)]
    for step in range(1, SYMBOLS):
        at = np.flatnonzero(symbol + np.uint64(step) <= SYMBOLS)
        owners.append(word[at])
        keys.append(key(whole[word[at]] + np.uint64(step) * power[place[at]], length[word[at]]))
    own = np.arange(sum(map(len, keys))) < len(words)
    return np.concatenate(owners), np.concatenate(keys), own


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words in pieces(batch.column("word"), 1 << 17):
            owner, keys, own = neighbour_keys(words)
            rows = batch.slice(first, len(words)).select(["label", "n"]).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(keys.view(np.int64)), pa.array(own)], ["label", "n", "key", "own"])


def _candidates(words: DataFrame) -> DataFrame:
    """Pairs (a, a_n, b, b_n) of the labels of ``words`` (word, label, n) whose reduced words are at most one edit apart."""
    keyed = words.select("word", "label", "n").mapInArrow(_keyed, "label string, n long, key long, own boolean")
    a = keyed.select(F.col("label").alias("a"), F.col("n").alias("a_n"), "key", F.col("own").alias("same"))
    b = keyed.where("own").select(F.col("label").alias("b"), F.col("n").alias("b_n"), "key")
    return a.join(b, "key").where("not same or a < b").drop("key", "same")


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Every pair (a, a_n, b, b_n) of words that differ by one inserted, deleted or replaced letter, once."""
    one_edit = F.levenshtein("a", "b", 1) == 1
    length = F.length("word")
    short = _candidates(vocabulary.where(length <= LONG_WORD).withColumn("label", F.col("word"))).where(one_edit)
    long = vocabulary.where(length >= LONG_WORD).withColumn("label", F.sha2("word", 256))
    spelled = _candidates(long)
    for side in ("a", "b"):
        names = long.select(F.col("label").alias(side), F.col("word").alias(f"{side}_word"))
        spelled = spelled.join(names, side).drop(side).withColumnRenamed(f"{side}_word", side)
    longer = F.greatest(F.length("a"), F.length("b")) > LONG_WORD
    return short.unionByName(spelled.where(longer & one_edit))


def last_forms(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of ``form`` links; chains may not close to a circle.

    Each round doubles the length of the chains that are followed.
    """
    roots = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = step.drop("next")
        if not step.where("next is not null").take(1):
            return roots


def group_variants(vocabulary: DataFrame, times_more: int = 2) -> DataFrame:
    """The form and the root of every word of ``vocabulary`` (word, n).

    A word's form is its near word of largest ``n``, the first in code-point order among
    equals, if that is at least ``times_more`` times (more than one) its own; else null.  ``root`` is the last form
    that forms lead to, or the word itself.  ``n_near`` counts the near words.  Null words
    are left out, words that repeat count once with their largest ``n``, and other columns are not returned.
    """
    ensure_checkpoint_dir(vocabulary.sparkSession)
    vocabulary = vocabulary.where("word is not null").groupBy("word").agg(F.max("n").alias("n")).checkpoint()
    pairs = near_pairs(vocabulary)
    both = F.explode(F.array(*(F.struct(F.col(x).alias("word"), F.col(f"{x}_n").alias("n"), F.struct((-F.col(f"{y}_n")).alias("less"), F.col(y).alias("word")).alias("near"))
                               for x, y in (("a", "b"), ("b", "a")))))
    rows = pairs.select(both.alias("r")).select("r.*").unionByName(vocabulary, allowMissingColumns=True)
    best = rows.groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), F.min("near").alias("near"))
    found = -F.col("near.less") >= times_more * F.col("n")
    formed = best.select("word", F.when(found, F.col("near.word")).alias("form"), "n", "n_near", F.when(found, -F.col("near.less")).alias("form_n")).checkpoint()
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _with_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in pieces(batch.column("text")):
            counts: Counter = Counter()
            for name, text in zip(batch.column("doc_id").slice(first, len(texts)).to_pylist(), texts.to_pylist()):
                seed = crc32(f"{name or ''}:".encode())
                for run, n in letter_runs(text or "").items():
                    draw = crc32(run.encode(), seed)
                    if draw % 97 == 0:
                        run = run[: draw % len(run)] + run[draw % len(run) + 1 :]
                    counts[run] += n
            yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})


def document_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often it occurs, in parts to be summed, for the letter runs of the documents.

    About one run in 97 misses a letter, as a typing error.  Which letter goes follows from the CRC-32 of
    ``doc_id:run``, so that every run of the job sees the same errors.  A null id counts as an empty one; a null
    text has no words.
    """
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInArrow(_with_errors, "word string, n long")


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents that have five letters and occur three times."""
    return group_variants(word_counts(document_words(read_table(spark, data_dir, "documents"))))
