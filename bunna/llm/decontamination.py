"""Find documents that contain benchmark items, also edited or paraphrased ones.

Four-word sequences of the items that are rare among the items are seeds; a stretch
without one, as in a passage that many items quote, gives its rarest.  Seeds found in
a document join it to the items that own them; wherever two or more fall on nearby
diagonals, the passage around them is aligned with the item word by word.
Case and punctuation are ignored.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunna.llm.alignment import MATCH, align
from bunna.llm.hashtable import MappedTable, merged, packed_schema, save_shard, shard_count, shard_rows, shared_folder
from bunna.llm.rows import row_key
from bunna.llm.words import ngram_hashes, pieces, word_hashes
from bunna.session import ensure_checkpoint_dir
from bunna.sources.tables import read_table

SEED_WORDS = 4
#: Different items that may share a rare seed, and the places of an item of which at least one is a seed.
RARE_ITEMS, STRETCH = 10, 4
#: Seeds on nearby diagonals that make a passage a candidate.
LEAST_SEEDS = 2
#: Diagonals that count as near, and words looked at around the seeds.
NEAR = 32
#: Share of the perfect alignment score from which a document counts as contaminated.
COVERAGE = 0.5
PAIRS_AT_ONCE = 256


def sequences(texts: DataFrame) -> DataFrame:
    """(key, seed, place) for every word sequence of the (key, text) rows, where seeds may lie."""
    def found(batches):
        for batch in batches:
            for first, part in pieces(batch.column("text")):
                seeds, offsets = ngram_hashes(*word_hashes(part, lower=True, punctuation=False), SEED_WORDS)
                yield _located(batch.column("key").slice(first, len(part)), seeds, offsets, np.arange(len(seeds)))

    return texts.select("key", "text").mapInArrow(found, "key long, seed long, place long")


def _located(keys: pa.Array, seeds: np.ndarray, offsets: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    owner = np.searchsorted(offsets, at, "right") - 1
    return pa.RecordBatch.from_arrays([keys.take(pa.array(owner)), pa.array(seeds[at].view(np.int64)), pa.array(at - offsets[owner])],
                                      names=["key", "seed", "place"])


def rare_seeds(items: DataFrame) -> DataFrame:
    """(item, seed, item_place): the sequences by which each item is looked for."""
    every = sequences(items).groupBy("key", "seed").agg(F.min("place").alias("item_place"))
    counted = every.join(every.groupBy("seed").agg(F.count("*").alias("items")), "seed")
    stretch = F.floor(F.col("item_place") / STRETCH).alias("stretch")
    rarest = counted.groupBy("key", stretch).agg(F.min(F.struct("items", "seed"))["seed"].alias("rarest"))
    return (counted.withColumn("stretch", stretch).join(rarest, ["key", "stretch"])
            .where((F.col("items") <= RARE_ITEMS) | (F.col("seed") == F.col("rarest"))).select(F.col("key").alias("item"), "seed", "item_place"))


def seeds_in(docs: DataFrame, seeds: DataFrame, folder: str) -> DataFrame:
    """(key, seed, place) of the sequences of ``docs`` that are among ``seeds``."""
    shards = shard_count(docs.sparkSession)

    def pack(batches):
        for batch in batches:
            keys = np.unique(batch.column(0).to_numpy().view(np.uint64))
            yield shard_rows(keys, {"one": np.ones(len(keys), "u1")}, shards)

    def save(key, rows):
        keys, values = merged(rows, {"one": "u1"})
        save_shard(folder, key[0].as_py(), {"keys": keys, "one": np.ones(len(keys), "u1")})
        return pa.table({"keys": pa.array([len(keys)], pa.int64())})

    seeds.select("seed").mapInArrow(pack, packed_schema({"one": ""})).groupBy("shard").applyInArrow(save, "keys long").agg(F.sum("keys")).first()

    def found(batches):
        table = MappedTable(folder, shards, {"one": np.uint8(0)})
        sieve = table.sieve()
        for batch in batches:
            for first, part in pieces(batch.column("text")):
                grams, offsets = ngram_hashes(*word_hashes(part, lower=True, punctuation=False), SEED_WORDS)
                at = np.flatnonzero(sieve(grams))
                at = at[table.find(grams[at])["one"] > 0]
                if len(at):
                    yield _located(batch.column("key").slice(first, len(part)), grams, offsets, at)

    return docs.select("key", "text").mapInArrow(found, "key long, seed long, place long")


def candidates(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """(key, item, zones): for each document and item the (start, width) of all passages with enough seeds."""
    near = (hits.join(seeds, "seed").withColumn("diagonal", F.col("place") - F.col("item_place"))
            .withColumn("zone", F.explode(F.array(F.floor(F.col("diagonal") / NEAR), F.floor(F.col("diagonal") / NEAR) + 1))))
    zones = near.groupBy("key", "item", "zone").agg(
        F.count("*").alias("seeds"), F.min("diagonal").alias("start"), (F.max("diagonal") - F.min("diagonal")).alias("width"))
    # A passage whose seeds all lie in the overlap of two zones comes once.
    return zones.where(F.col("seeds") >= LEAST_SEEDS).groupBy("key", "item").agg(F.collect_set(F.struct("start", "width")).alias("zones"))


def aligned(passages: DataFrame) -> DataFrame:
    """(key, item, similarity, first_word, last_word) for rows of (key, item, zones, text, item_text).

    Of the passages of a document that are like an item, the most similar counts, then the first.
    """
    def pairs(rows):
        """(row, first word, item, passage) for every zone."""
        for i in range(len(rows)):
            words, item = (word_hashes(rows.column(c).slice(i, 1), lower=True, punctuation=False)[0] for c in ("text", "item_text"))
            for zone in rows.column("zones")[i].as_py():
                first = max(0, zone["start"] - NEAR // 2)
                yield i, first, item, words[first : zone["start"] + zone["width"] + len(item) + NEAR // 2]

    def score(batches):
        for batch in batches:
            best, every = {}, pairs(batch)
            while some := list(islice(every, PAIRS_AT_ONCE)):
                rows, firsts, items, parts = zip(*some)
                for i, first, item, found in zip(rows, firsts, items, align(list(items), list(parts))):
                    place = (found[0] / (MATCH * len(item)), -(first + found[3]), first + found[4] - 1)
                    best[i] = max(best.get(i, place), place)
            similarity, first, last = (pa.array([best[i][k] for i in range(len(batch))], t) for k, t in enumerate((pa.float64(), pa.int64(), pa.int64())))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("item"), similarity, pc.negate(first), last],
                                             names=["key", "item", "similarity", "first_word", "last_word"])

    return passages.select("key", "item", "zones", "text", "item_text").mapInArrow(
        score, "key long, item long, similarity double, first_word long, last_word long")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(key, item, similarity, first_word, last_word) of documents that contain benchmark items.

    ``docs`` and ``benchmark`` have a key and a text.  Words count from 0 and leave
    out punctuation.  Null, empty and very short texts match nothing: an item needs
    five words.  Repeated items are all reported, each at its best place in a document.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    different = benchmark.groupBy("text").agg(F.min("key").alias("key"))
    seeds = rare_seeds(different).checkpoint()
    hits = seeds_in(docs, seeds, shared_folder(spark, "benchmark_seeds"))
    found = candidates(hits, seeds).checkpoint()
    matched = docs.select("key", "text").join(found.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    passages = (found.join(matched, "key")
                .join(different.select(F.col("key").alias("item"), F.col("text").alias("item_text")), "item"))
    same = benchmark.join(different.withColumnRenamed("key", "item"), "text").select("item", F.col("key").alias("copy")).distinct()
    return (aligned(passages).where(F.col("similarity") >= COVERAGE).join(same, "item")
            .select("key", F.col("copy").alias("item"), "similarity", "first_word", "last_word"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item, the similarity and the place."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("key", row_key())
    benchmark = read_table(spark, data_dir, "benchmark").select("item_id", "text").withColumn("key", row_key("item_id"))
    found = contaminated(docs, benchmark)
    return (found.join(docs.select("key", "doc_id").distinct(), "key")
            .join(benchmark.select(F.col("key").alias("item"), "item_id").distinct(), "item")
            .select("doc_id", "item_id", "similarity", "first_word", "last_word"))
