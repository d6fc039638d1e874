"""Passages that occur more than once in a corpus, found through an index that grows by batches.

The index is a family of suffix arrays.  Every batch of texts gets one of its own, which is
scanned against the arrays that exist; arrays of equal size are then merged, so that an
entry is rewritten about as often as the corpus doubles.

A passage of ``LENGTH`` bytes is found without storing a suffix for every byte.  Of the
suffixes that start in its first half, the one whose next ``PREFIX`` bytes have the least
hash stands for it.  Equal passages choose the same one, wherever they lie, so only about
one suffix in a hundred is stored.  The arrays are ordered by the hash of these bytes,
not by the bytes, as a scan only has to bring equal beginnings together.

Neighbouring passages mostly choose the same suffix: together they form a stretch.  Equal
stretches repeat as a whole.  Where stretches begin alike and differ later, as in edited
copies, each different one is compared byte by byte through the hashes of its passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunna.llm.hashtable import MappedTable, merged, packed_schema, save_shard, shard_count, shard_rows, shared_folder, sum_by_key
from bunna.llm.rows import passed_through, row_key
from bunna.llm.words import combine, mix
from bunna.session import run_folder
from bunna.sources.tables import read_table

#: Bytes of a passage that counts as repeated.
LENGTH = 400
#: Bytes that a stored suffix is found by.
PREFIX = 200
#: Passage starts that are hashed together; longer texts are taken piece by piece.
BLOCK = 1 << 17
#: Batches that a whole table is added in.
BATCHES = 4

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 24) - 1)


@cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(2 * BLOCK, base, np.uint64))), dtype=np.uint64)


@dataclass
class Stretches:
    """Runs of passages that chose the same suffix, in one block of texts.

    ``first`` and ``last`` are the starts of a run's passages in the block, ``row`` and
    ``at`` the text and the place in it where the run starts.
    """

    sums: np.ndarray
    first: np.ndarray
    last: np.ndarray
    prefix: np.ndarray
    whole: np.ndarray
    row: np.ndarray
    at: np.ndarray

    def passages(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(run, hash) of every passage in the ``chosen`` runs."""
        sizes = self.last[chosen] - self.first[chosen] + 1
        run = np.repeat(chosen, sizes)
        start = self.first[run] + np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return run, combine(self.prefix[run], _hashes(self.sums, start, start + LENGTH))


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (sums[end] - sums[start]) * _powers(pow(_BASE, -1, 1 << 64))[start]


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, rows, places, lengths) of parts of texts, about ``BLOCK`` bytes together.

    The parts of a long text overlap, so that every passage lies whole in one part.
    """
    parts, size = [], 0
    for row, text in enumerate(texts):
        data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
        for at in range(0, len(data) - LENGTH + 1, BLOCK):
            piece = data[at : at + BLOCK + LENGTH - 1]
            if size + len(piece) > 2 * BLOCK:
                yield _joined(parts)
                parts, size = [], 0
            parts.append((piece, row, at))
            size += len(piece)
    if parts:
        yield _joined(parts)


def _joined(parts):
    pieces, rows, places = zip(*parts)
    return np.concatenate(pieces), np.array(rows), np.array(places), np.array([len(p) for p in pieces])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def stretches(texts: pa.Array) -> Iterator[Stretches]:
    """The stretches of all texts that hold a passage; ``texts`` is binary."""
    for data, rows, places, lengths in _blocks(texts):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _powers(_BASE)[: len(data)], dtype=np.uint64)))
        at = np.arange(len(data) - PREFIX + 1)
        prefixes = mix((sums[PREFIX:] - sums[:-PREFIX]) * _powers(pow(_BASE, -1, 1 << 64))[: len(at)])
        # Among equal hashes the first place wins, in every copy alike.
        chosen = (_least((prefixes & ~_PLACE) | at.astype(np.uint64), LENGTH - PREFIX + 1) & _PLACE).astype(np.int64)
        ends = np.cumsum(lengths)
        start = np.flatnonzero(np.arange(len(chosen)) + LENGTH <= np.repeat(ends, lengths)[: len(chosen)])
        chosen = chosen[start]
        new = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
        first, last = start[new], start[np.concatenate((new[1:], [len(start)])) - 1]
        prefix = prefixes[chosen[new]]
        shape = ((chosen[new] - first) * LENGTH + last - first).astype(np.uint64)
        part = np.searchsorted(ends, first, "right")
        yield Stretches(sums, first, last, prefix, combine(prefix, _hashes(sums, first, last + LENGTH), shape),
                        rows[part], places[part] + first - (ends - lengths)[part])


def _owner(keys: np.ndarray, s: Stretches) -> np.ndarray:
    """A number for each stretch of a corpus, the same in every scan."""
    return combine(keys[s.row], s.at.astype(np.uint64))


ENTRY = "prefix long, whole long, times long, owner long"


def suffixes(docs: DataFrame) -> DataFrame:
    """The suffix array entries of ``docs`` (key, bytes, and any columns to keep): one row for each stretch."""
    kept = [f for f in docs.schema.fields if f.name not in ("key", "bytes")]

    def entries(batches):
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            for s in stretches(batch.column("bytes")):
                owner = _owner(keys, s)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name).take(pa.array(s.row)) for f in kept), pa.array(s.prefix.view(np.int64)),
                     pa.array(s.whole.view(np.int64)), pa.array(np.ones(len(owner), np.int64)), pa.array(owner.view(np.int64))],
                    names=[*(f.name for f in kept), "prefix", "whole", "times", "owner"])

    return docs.mapInArrow(entries, ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), ENTRY]))


def _together(entries: DataFrame) -> DataFrame:
    return entries.groupBy("prefix", "whole").agg(F.sum("times").alias("times"), F.min("owner").alias("owner"))


@dataclass
class SuffixFamily:
    """Suffix arrays whose sizes fall geometrically, in ``folder``, and the beginnings found more than once."""

    spark: SparkSession
    folder: str
    levels: list[tuple[str, int]] = field(default_factory=list)
    matches: list[str] = field(default_factory=list)

    def _write(self, entries: DataFrame, name: str) -> str:
        path = f"{self.folder}/{name}-{len(self.matches)}-{len(self.levels)}"
        entries.write.parquet(path)
        return path

    def _array(self, entries: DataFrame) -> tuple[str, int]:
        path = self._write(_together(entries).sortWithinPartitions("prefix", "whole"), "array")
        return path, self.spark.read.parquet(path).count()

    def add(self, entries: DataFrame) -> None:
        """Add a batch: sort it, scan it against the other arrays, then merge arrays of about equal size."""
        self.levels.append(self._array(entries))
        batch = self.spark.read.parquet(self.levels[-1][0])
        found = batch.groupBy("prefix").agg(F.sum("times").alias("times")).where("times > 1").select("prefix")
        for path, _ in self.levels[:-1]:
            found = found.unionByName(batch.select("prefix").join(self.spark.read.parquet(path), "prefix", "left_semi"))
        self.matches.append(self._write(found.distinct(), "matches"))
        while len(self.levels) > 1 and self.levels[-2][1] < 1.5 * self.levels[-1][1]:
            pair = self.spark.read.parquet(self.levels[-2][0], self.levels[-1][0])
            self.levels[-2:] = [self._array(pair)]

    def repeated(self) -> DataFrame:
        """The stretches that share their beginning with another place: ENTRY, and whether the places differ."""
        entries = _together(self.spark.read.parquet(*(path for path, _ in self.levels)))
        entries = entries.join(self.spark.read.parquet(*self.matches).distinct(), "prefix", "left_semi")
        differ = entries.groupBy("prefix").agg((F.count("*") > 1).alias("differ"))
        return entries.join(differ, "prefix")


PASSAGE = {"times": "u4"}
STRETCH = {"times": "u1", "differ": "u1", "owner": "u8"}
_UNKNOWN = {"times": np.uint8(0), "differ": np.uint8(0), "owner": np.uint64(0)}


def _save_stretches(repeated: DataFrame, folder: str, shards: int) -> None:
    def pack(batches):
        for batch in batches:
            keys = batch.column("whole").to_numpy().view(np.uint64)
            order = np.argsort(keys)
            values = {"times": np.minimum(batch.column("times").to_numpy(), 2).astype("u1"),
                      "differ": batch.column("differ").to_numpy(zero_copy_only=False).astype("u1"),
                      "owner": batch.column("owner").to_numpy().view(np.uint64)}
            yield shard_rows(keys[order], {name: v[order] for name, v in values.items()}, shards)

    def save(key, rows):
        keys, values = merged(rows, STRETCH)
        save_shard(folder, key[0].as_py(), {"keys": keys, **values})
        return pa.table({"shard": [key[0]]})

    repeated.select("whole", "times", "differ", "owner").mapInArrow(pack, packed_schema(STRETCH)).groupBy("shard").applyInArrow(save, "shard long").count()


def _save_passages(docs: DataFrame, stretch_folder: str, folder: str, shards: int) -> None:
    """Save the hashes of repeated passages in stretches that only begin alike.

    One place of each different stretch stands for all of its places.
    """
    def hashes(batches):
        table = MappedTable(stretch_folder, shards, _UNKNOWN)
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            for s in stretches(batch.column("bytes")):
                known = table.find(s.whole)
                run, found = s.passages(np.flatnonzero((known["differ"] == 1) & (known["owner"] == _owner(keys, s))))
                found, times = sum_by_key(found, {"times": known["times"][run].astype("u4")})
                yield shard_rows(found, {"times": np.minimum(times["times"], 2).astype("u4")}, shards)

    def save(key, rows):
        keys, values = merged(rows, PASSAGE)
        again = values["times"] > 1
        save_shard(folder, key[0].as_py(), {"keys": keys[again], "times": values["times"][again]})
        return pa.table({"shard": [key[0]]})

    docs.mapInArrow(hashes, packed_schema(PASSAGE)).groupBy("shard").applyInArrow(save, "shard long").count()


def _covered(texts: pa.Array, stretch_table: MappedTable, passage_table: MappedTable) -> list[list[tuple[int, int]]]:
    """For each text the spans of bytes that repeated passages cover, in order, merged where they meet."""
    spans: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
    for s in stretches(texts):
        known = stretch_table.find(s.whole)
        run, hashes = s.passages(np.flatnonzero((known["differ"] == 1) & (known["times"] == 1)))
        hit = np.flatnonzero(passage_table.find(hashes)["times"])
        offset = np.arange(len(run)) - np.searchsorted(run, run)
        whole = np.flatnonzero(known["times"] > 1)
        rows = np.concatenate((s.row[whole], s.row[run[hit]]))
        start = np.concatenate((s.at[whole], s.at[run[hit]] + offset[hit]))
        end = np.concatenate((s.at[whole] + s.last[whole] - s.first[whole], start[len(whole):])) + LENGTH
        order = np.lexsort((start, rows))
        for row, a, b in zip(rows[order].tolist(), start[order].tolist(), end[order].tolist()):
            if spans[row] and a <= spans[row][-1][1]:
                spans[row][-1] = (spans[row][-1][0], max(b, spans[row][-1][1]))
            else:
                spans[row].append((a, b))
    return spans


RESULTS = "n_bytes long, spans array<struct<start:long,end:long>>, kept binary"


def cut_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", batches: int = BATCHES) -> DataFrame:
    """``docs`` with the text column replaced by n_bytes, spans and kept.

    ``spans`` are the bytes of the text that lie in a passage of ``LENGTH`` bytes which
    starts anywhere else too, in the same text or another; ``kept`` are the other bytes.
    Passages never reach over the end of a text.  All places of a passage are cut, the
    first included.  Null texts are empty; rows that repeat are copies of each other.
    Other columns pass through, unless they have the name of a result.  Texts are worked
    on in blocks, whatever their length.  Passages are compared by hashes of 64 bits.
    """
    spark = docs.sparkSession
    keep = passed_through(docs, text, RESULTS)
    data = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("bytes")
    keyed = docs.select(row_key(id, text).alias("key"), data)
    shards = shard_count(spark)

    family = SuffixFamily(spark, run_folder(spark, "suffix_arrays"))
    staged = f"{family.folder}/batches"
    suffixes(keyed.withColumn("batch", F.pmod("key", F.lit(batches)).cast("int"))).write.partitionBy("batch").parquet(staged)
    for batch in range(batches):
        family.add(spark.read.schema(f"{ENTRY}, batch int").parquet(staged).where(F.col("batch") == batch).drop("batch"))
    stretch_folder, passage_folder = shared_folder(spark, "repeated_stretches"), shared_folder(spark, "repeated_passages")
    _save_stretches(family.repeated(), stretch_folder, shards)
    _save_passages(keyed, stretch_folder, passage_folder, shards)

    def cut(batches):
        tables = MappedTable(stretch_folder, shards, _UNKNOWN), MappedTable(passage_folder, shards, {"times": np.uint32(0)})
        for batch in batches:
            texts = batch.column(0)
            spans = _covered(texts, *tables)
            kept = []
            for value, found in zip(texts, spans):
                whole = memoryview(value.as_buffer())
                edges = [0, *(x for span in found for x in span), len(whole)]
                kept.append(b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2])))
            rows = [[{"start": a, "end": b} for a, b in found] for found in spans]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([len(v.as_buffer()) for v in texts], pa.int64()),
                 pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                names=[*(f.name for f in keep), "n_bytes", "spans", "kept"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in keep]
    return docs.select(data, *(F.col(f"`{f.name}`") for f in keep)).mapInArrow(cut, ", ".join([*columns, RESULTS]))


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in passages that the documents hold more than once, and a digest of the rest."""
    cut = cut_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
