"""Group texts that are near copies: consistent weighted sampling over TF-IDF shingles.

A text is the multiset of its five-word shingles, each weighted by how rare it is in
the corpus.  Improved consistent weighted sampling draws hashes that agree between
two texts with the probability of their weighted Jaccard similarity; texts that
agree on a whole band of hashes are candidates, and every link is verified on the
shingles themselves.

Texts with equal shingles count as one.  Within a bucket, everyone is first compared
with its most central text, the one that shares most buckets with others: in a group
of edited copies, that is the one closest to the original.  Most of a group is linked
by then.  Where a bucket still holds several classes, texts outside its largest class
lead in turn and are compared with everyone, block by block, until one class is left
or all of them have led.  So no link that a shared bucket offers is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bunna.llm.components import connected_components
from bunna.llm.hashtable import MappedTable, merged, packed_schema, save_shard, shard_count, shard_rows, shared_folder
from bunna.llm.rows import row_key
from bunna.llm.words import combine, mix, ngram_hashes, pieces, word_hashes
from bunna.session import ensure_checkpoint_dir
from bunna.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts of similarity 0.8 share one of 8 bands of 3 hashes with probability 0.997.
BANDS, BAND_HASHES = 8, 3
BLOCK_BYTES = 6 << 20
#: How much more a shingle of a single text weighs than one of every text.
RARITY = 0.25
#: Leaders and texts that one row compares, and leaders of a bucket in the first round after the central one.
LEADERS, TEXTS, FIRST_ROUND = 64, 256, 64
#: Shingles of leaders that a task holds at once; a longer text is held alone.
HELD_SHINGLES = 4 << 20
SAVED = np.dtype([("shingle", "u8"), ("weight", "f4")])


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, counts, offsets): each text's distinct shingles in rising order.

    Case is ignored.  A text of one to four words is one shingle; one without words has none.
    """
    words, ends = word_hashes(texts, lower=True)
    grams, offsets = ngram_hashes(words, ends, SHINGLE_WORDS)
    sets = []
    for i in range(len(texts)):
        own = grams[offsets[i] : offsets[i + 1]]
        if not len(own) and ends[i + 1] > ends[i]:
            own = combine(*np.split(words[ends[i] : ends[i + 1]], ends[i + 1] - ends[i]))
        sets.append(np.sort(own))
    sizes = np.array([len(s) for s in sets])
    every = np.concatenate(sets) if sets else grams
    starts = np.concatenate(([0], np.cumsum(sizes)))
    new = np.ones(len(every), bool)
    new[1:] = every[1:] != every[:-1]
    new[starts[:-1][sizes > 0]] = True
    first = np.flatnonzero(new)
    return every[first], np.diff(np.append(first, len(every))), np.searchsorted(first, starts)


def document_frequencies(texts: DataFrame, folder: str) -> Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """Count in how many texts each shingle occurs; returns a maker of weight functions for tasks.

    A weight is count * (1 + RARITY * log(texts / frequency) / log(texts)): from one for a
    shingle of every text to 1 + RARITY for one of a single text.  The range is narrow
    because the passages of a large group of copies are common in the corpus: if they
    weighed little, small edits would part the group.  Only shingles of two texts or more are stored.
    """
    shards = shard_count(texts.sparkSession)

    def count(batches):
        for batch in batches:
            for _, part in pieces(batch.column(0), BLOCK_BYTES):
                keys, times = np.unique(shingles(part)[0], return_counts=True)
                yield shard_rows(keys, {"texts": times.astype("f4")}, shards)

    def save(key, rows):
        keys, values = merged(rows, {"texts": "f4"})
        common = values["texts"] > 1
        save_shard(folder, key[0].as_py(), {"keys": keys[common], "texts": values["texts"][common]})
        return pa.table({"keys": pa.array([int(common.sum())], pa.int64())})

    total = max(texts.count(), 2)
    texts.mapInArrow(count, packed_schema({"texts": ""})).groupBy("shard").applyInArrow(save, "keys long").agg(F.sum("keys")).first()

    def weigher():
        table = MappedTable(folder, shards, {"texts": np.float32(1)})
        return lambda keys, counts: counts * (1 + RARITY * (1 - np.log(table.find(keys)["texts"]) / np.log(total)))

    return weigher


def samples(keys: np.ndarray, weights: np.ndarray, starts: np.ndarray, which: int) -> np.ndarray:
    """Hash number ``which`` of each weighted set; every set has a key."""
    bits = mix(keys + np.uint64((2 * which + 1) * 0xC2B2AE3D27D4EB4F % 2**64))
    more = mix(bits)
    part = lambda h, at: ((h >> np.uint64(at)) & np.uint64(0xFFFFF)).astype("f4") * np.float32(2**-20) + np.float32(2**-21)
    r = -np.log(part(bits, 0) * part(bits, 20))
    log_c = np.log(-np.log(part(bits, 40) * part(more, 0)))
    shift = part(more, 20)
    step = np.floor(np.log(weights) / r + shift)
    # The least value names the sampled key and step; rounding absorbs differences between processors.
    return np.rint(np.minimum.reduceat(log_c - r * (step - shift + 1), starts) * 4096).astype(np.int64)


def signatures(docs: DataFrame, weigher: Callable, folder: str) -> DataFrame:
    """(key, content, weight, file, start, size, bands) of each text with words.

    Equal shingles give equal ``content``.  Texts that can have a link also get ``bands``,
    and their shingles that occur in other texts are saved: ``size`` of them
    from number ``start`` of ``file``.  A retried task writes a new file, which its rows name.
    """

    def sign(batches):
        weigh, file, saved = weigher(), uuid.uuid4().hex, 0
        with open(f"{folder}/{file}", "wb") as out:
            for batch in batches:
                for first, texts in pieces(batch.column("text"), BLOCK_BYTES):
                    keys, counts, offsets = shingles(texts)
                    full = np.flatnonzero(np.diff(offsets))
                    if not len(full):
                        continue
                    starts, weights = offsets[full], weigh(keys, counts)
                    known = weights < (1 + RARITY) * counts * (1 - 1e-9)
                    total, shared = np.add.reduceat(weights, starts), np.add.reduceat(weights * known, starts)
                    # What a text shares with another is at most what it shares with the whole corpus.
                    linkable = shared >= (SIMILARITY - 1e-6) * total
                    keep = known & np.repeat(linkable, np.diff(offsets)[full])
                    rows = np.empty(np.count_nonzero(keep), SAVED)
                    rows["shingle"], rows["weight"] = keys[keep], weights[keep]
                    out.write(rows.tobytes())
                    sizes = np.add.reduceat(keep.astype(np.int64), starts)
                    at, saved = saved + np.cumsum(sizes) - sizes, saved + len(rows)
                    narrow = weights.astype("f4")
                    hashes = [samples(keys, narrow, starts, k).astype(np.uint64) for k in range(BANDS * BAND_HASHES)]
                    bands = np.stack([combine(np.full(len(full), b, np.uint64), *hashes[b::BANDS]) for b in range(BANDS)], 1)
                    content = np.add.reduceat(mix(keys) * counts.astype(np.uint64), starts)
                    yield pa.RecordBatch.from_arrays([
                        batch.column("key").slice(first, len(texts)).take(pa.array(full)), pa.array(content.view(np.int64)),
                        pa.array(total), pa.array([file] * len(full)), pa.array(at), pa.array(sizes),
                        pa.array([b if may else None for b, may in zip(bands.view(np.int64), linkable)], pa.list_(pa.int64())),
                    ], names=["key", "content", "weight", "file", "start", "size", "bands"])

    return docs.select("key", "text").mapInArrow(
        sign, "key long, content long, weight double, file string, start long, size long, bands array<long>")


def similarities(leaders: list[np.ndarray], leader_weights: np.ndarray, texts: Iterator[tuple[np.ndarray, float]]) -> Iterator[np.ndarray]:
    """For each (saved shingles, weight) of ``texts`` its weighted Jaccard similarity to every leader."""
    every = np.concatenate(leaders)
    owner = np.repeat(np.arange(len(leaders)), [len(x) for x in leaders])
    order = np.argsort(every["shingle"])
    shingle, weight, owner = every["shingle"][order], every["weight"][order], owner[order]
    for own, total in texts:
        low, high = (np.searchsorted(shingle, own["shingle"], side) for side in ("left", "right"))
        times = high - low
        at = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
        shared = np.bincount(owner[at], np.minimum(weight[at], np.repeat(own["weight"], times)), len(leaders))
        yield shared / (total + leader_weights - shared)


def links(tiles: DataFrame, folder: str) -> DataFrame:
    """The different pairs (a, b) of components that a link joins.

    A row of ``tiles`` has an array of ``leaders`` and one of ``texts``, each with
    component, weight and where its shingles are; all of one are compared with all of the other.
    """
    read = lambda t: np.fromfile(f"{folder}/{t['file']}", SAVED, t["size"], offset=t["start"] * SAVED.itemsize)

    def compare(batches):
        for batch in batches:
            found = set()
            for leaders, texts in zip(*(batch.column(c) for c in ("leaders", "texts"))):
                leaders, texts = leaders.as_py(), texts.as_py()
                held = np.cumsum([x["size"] for x in leaders]) // HELD_SHINGLES
                for part in np.split(np.array(leaders, object), np.flatnonzero(np.diff(held)) + 1):
                    components = np.array([x["component"] for x in part])
                    alike = similarities([read(x) for x in part], np.array([x["weight"] for x in part]), ((read(t), t["weight"]) for t in texts))
                    for text, similarity in zip(texts, alike):
                        found.update((text["component"], int(c)) for c in components[similarity >= SIMILARITY - 1e-6] if c != text["component"])
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    found = tiles.select("leaders", "texts").mapInArrow(compare, "a long, b long")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def in_blocks(members: DataFrame, name: str, count: Column, size: int) -> DataFrame:
    """The members of each bucket in arrays of about ``size``, where ``count`` is how many it has."""
    block = F.pmod(F.xxhash64("key", F.lit("block")), F.ceil(count / size)).alias(f"{name}_block")
    return members.groupBy("bucket", block).agg(F.collect_list(F.struct("component", "weight", "file", "start", "size")).alias(name))


def tiled(members: DataFrame, leaders: DataFrame, parts: int) -> DataFrame:
    """Rows for ``links`` that bring all ``members`` of a bucket together with its blocks of ``leaders``."""
    texts = in_blocks(members, "texts", F.col("members"), TEXTS)
    return texts.join(leaders, "bucket").repartition(parts, "bucket", "texts_block", "leaders_block")


def moved(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """``rows`` with the component that theirs has become part of."""
    names = joined.select(F.col("node").alias("component"), F.col("component").alias("into"))
    return rows.join(names, "component", "left").withColumn("component", F.coalesce("into", "component")).drop("into")


def linked_in_buckets(members: DataFrame, folder: str) -> DataFrame:
    """(node, component) of every text that shares a bucket (bucket, key, weight, file, start, size, members)."""
    parts = shard_count(members.sparkSession)
    central = members.groupBy("key").agg(F.sum("members").alias("near"))
    leads = members.join(central, "key").groupBy("bucket").agg(F.max(F.struct("near", "key", "weight", "file", "start", "size")).alias("l"))
    members = members.withColumn("component", F.col("key"))
    first = leads.select("bucket", F.lit(0).alias("leaders_block"),
                         F.array(F.struct(F.col("l.key").alias("component"), "l.weight", "l.file", "l.start", "l.size")).alias("leaders"))
    joined = connected_components(links(tiled(members, first, parts), folder))
    found = moved(members.select("key", "component").distinct(), joined).checkpoint()
    members, most = moved(members, joined), FIRST_ROUND
    while True:
        sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
            F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("all"), F.count("*").alias("classes"))
        apart = sizes.where("classes > 1").select("bucket", F.col("largest.component").alias("largest"), (F.col("all") - F.col("largest.n")).alias("apart"))
        members = members.join(apart, "bucket").checkpoint()
        if members.isEmpty():
            return found.withColumnRenamed("key", "node")
        # About ``most`` texts of each bucket lead, drawn by hash; all do where no more are apart.
        drawn = F.pmod(F.xxhash64("key", F.lit(most)), F.lit(1 << 30)) < F.lit(most) / F.col("apart") * (1 << 30)
        leaders = in_blocks(members.where("component != largest").where(drawn), "leaders", F.least("apart", F.lit(most)), LEADERS)
        joined = connected_components(links(tiled(members, leaders, parts), folder))
        found = moved(found, joined).checkpoint()
        members = moved(members.where(F.col("apart") > most).drop("largest", "apart"), joined)
        most *= 16


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, id, class_id, keep) for each different row of (id, text).

    Texts of similarity 0.8 or more are linked, and linked texts form a
    class; ``class_id`` is the least id in it and ``keep`` marks one row of it.  A
    text without words is a class of its own.  Rows equal in id and text are one
    row with one ``key``, which ``row_key`` computes.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(row_key(id, text).alias("key"), F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    weigher = document_frequencies(docs.select("text"), shared_folder(spark, "shingle_frequencies"))
    folder = shared_folder(spark, "shingles")
    signed = signatures(docs, weigher, folder).checkpoint()
    alike = signed.groupBy("content").agg(F.min(F.struct("key", "weight", "file", "start", "size", "bands")).alias("first"))
    buckets = alike.select("first.*").select("key", "weight", "file", "start", "size", F.explode("bands").alias("bucket"))
    crowded = buckets.join(buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "bucket").checkpoint()
    found = linked_in_buckets(crowded, folder)

    copies = signed.join(alike.select("content", F.col("first.key").alias("node")), "content").select("key", "node").distinct()
    classes = copies.join(found, "node", "left").select("key", F.coalesce("component", "node").alias("component"))
    rows = docs.select("key", "id").distinct().join(classes, "key", "left").withColumn("component", F.coalesce("component", "key"))
    first = rows.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first"))
    return rows.join(first, "component").select(
        "key", F.col("id").alias(id), F.col("first.id").alias("class_id"), (F.col("key") == F.col("first.key")).alias("keep"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document, and which one of the class stays."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("key")
