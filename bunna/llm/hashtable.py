"""Count tables over 64-bit hashes that are larger than any one task.

Map tasks send each shard one packed row of sorted keys and values, so Spark moves
a few large rows instead of one row for each key.  A shard is a range of hashes;
the number of shards follows ``spark.sql.shuffle.partitions``, which is sized to the
data.  Each merged shard becomes a set of sorted arrays in the shared folder, and
any later task maps them into memory instead of loading them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from bunna.session import run_folder


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder that the driver and all executors open as ordinary files.

    Memory-mapped files need a mounted path, so the shared folder of the cluster
    (``spark.checkpoint.dir``) must be one; an object store raises ValueError.
    """
    url = urlparse(run_folder(spark, name))
    if url.scheme not in ("", "file"):
        raise ValueError(f"{name}: memory-mapped tables need a mounted shared folder, not {url.scheme}://")
    os.makedirs(url.path, exist_ok=True)
    return url.path


def shard_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each key; it rises with the key."""
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def pack(values: np.ndarray) -> bytes:
    """The bytes of an array, first bytes together, then second bytes and so on.

    The high bytes of sorted keys and of small counts are then long runs, which the
    compression of the shuffle removes.
    """
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(data: bytes, dtype: np.dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def packed_schema(columns: dict[str, str]) -> str:
    return ", ".join(["shard long", "keys binary", *(f"{c} binary" for c in columns)])


def shard_rows(keys: np.ndarray, values: dict[str, np.ndarray], shards: int) -> pa.RecordBatch:
    """One packed row for each shard that has any of the sorted ``keys``."""
    owner = shard_of(keys, shards)
    cuts = np.concatenate(([0], np.flatnonzero(owner[1:] != owner[:-1]) + 1, [len(keys)]))
    spans = [(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
    columns = {"shard": pa.array([int(owner[a]) for a, _ in spans], pa.int64())}
    for name, v in {"keys": keys, **values}.items():
        columns[name] = pa.array([pack(v[a:b]) for a, b in spans], pa.binary())
    return pa.RecordBatch.from_pydict(columns)


def sum_by_key(keys: np.ndarray, values: dict[str, np.ndarray]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Sorted distinct keys with the sum of each value column."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], {name: np.add.reduceat(v[order], first) for name, v in values.items()}


def merged(rows: pa.Table, dtypes: dict[str, str]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """All packed rows of one shard as sorted distinct keys with summed values."""
    join = lambda name, dtype: np.concatenate([unpack(x.as_py(), dtype) for x in rows[name]])
    return sum_by_key(join("keys", "u8"), {name: join(name, dtype) for name, dtype in dtypes.items()})


def save_shard(folder: str, shard: int, arrays: dict[str, np.ndarray]) -> None:
    """Write the arrays of one shard; a second attempt of a task leaves the same files."""
    for name, values in arrays.items():
        part = f"{folder}/.{uuid.uuid4().hex}"
        with open(part, "wb") as out:
            np.save(out, values)
        os.replace(part, f"{folder}/{shard}.{name}.npy")


class MappedTable:
    """Reads a saved table.  ``columns`` maps value columns to the value for an absent key."""

    def __init__(self, folder: str, shards: int, columns: dict[str, np.generic]):
        self.folder, self.shards, self.columns = folder, shards, columns
        self._open: dict[int, list[np.ndarray] | None] = {}

    def _shard(self, shard: int) -> list[np.ndarray] | None:
        if shard not in self._open:
            paths = [f"{self.folder}/{shard}.{name}.npy" for name in ("keys", *self.columns)]
            empty = not os.path.exists(paths[-1]) or os.path.getsize(paths[0]) <= 128
            self._open[shard] = None if empty else [np.load(p, mmap_mode="r") for p in paths]
        return self._open[shard]

    def _parts(self, keys: np.ndarray) -> Iterator[tuple[int, int, list[np.ndarray]]]:
        cuts = np.searchsorted(shard_of(keys, self.shards), np.arange(self.shards + 1))
        for shard in np.flatnonzero(np.diff(cuts)):
            if arrays := self._shard(int(shard)):
                yield cuts[shard], cuts[shard + 1], arrays

    def sieve(self) -> Callable[[np.ndarray], np.ndarray]:
        """A quick test that passes every key of the table and few others.

        It takes one byte for each of 2 ** 16 to 2 ** 26 ranges of hashes, whatever the table's size.
        """
        stored = [arrays[0] for shard in range(self.shards) if (arrays := self._shard(shard))]
        bits = int(np.clip(np.ceil(np.log2(64 * sum(map(len, stored)) + 1)), 16, 26))
        seen = np.zeros(1 << bits, bool)
        for keys in stored:
            seen[keys >> np.uint64(64 - bits)] = True
        return lambda keys: seen[keys >> np.uint64(64 - bits)]

    def find(self, keys: np.ndarray) -> dict[str, np.ndarray]:
        """Each column's value for every key, in the order of ``keys``."""
        order = np.argsort(keys)
        asked = keys[order]
        out = {name: np.full(len(keys), absent) for name, absent in self.columns.items()}
        for a, b, (known, *columns) in self._parts(asked):
            at = np.minimum(np.searchsorted(known, asked[a:b]), len(known) - 1)
            hit = np.flatnonzero(known[at] == asked[a:b])
            for name, values in zip(out, columns):
                out[name][order[a + hit]] = values[at[hit]]
        return out
