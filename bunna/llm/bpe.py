"""Encode texts with a byte-pair vocabulary and decode token ids again.

Reads the JSON format of vocabularies with word ends: texts are NFC-normalised and
lower-cased, split into words at white space and between letters, digits and other
signs, and each word's bytes are merged by rank.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunna.llm.rows import passed_through
from bunna.llm.words import pieces, word_hashes, word_spans
from bunna.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Bytes of text that are encoded together, which bounds the memory of a task.
BLOCK_BYTES = 4 << 20
#: Bytes up to which a word is merged by scanning its ranks; longer ones keep a heap.
SHORT = 64
ID_BITS = 20
NONE = 1 << 60


def byte_signs() -> list[str]:
    """The printable sign that stands for each byte: itself, or the next one from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class Codec:
    """Encoder and decoder of one vocabulary.

    Texts repeat their words, so a batch is encoded by its distinct words: all short
    ones side by side, a row of parts and a row of the ranks between them for each.
    """

    def __init__(self, definition: dict):
        model = definition["model"]
        vocab = model["vocab"]
        self.specials = {t["content"]: t["id"] for t in definition["added_tokens"]}
        tokens = {i: t for t, i in [*vocab.items(), *self.specials.items()]}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())
        pairs = np.array([vocab[a] << ID_BITS | vocab[b] for a, b in model["merges"]])
        ranked = np.array([rank << ID_BITS | vocab[a + b] for rank, (a, b) in enumerate(model["merges"])])
        order = np.argsort(pairs)
        self.pairs, self.ranked = pairs[order], ranked[order]
        end = model["end_of_word_suffix"]
        self.inner = np.array([vocab[c] for c in byte_signs()])
        self.last = np.array([vocab[c + end] for c in byte_signs()])
        self.find_words = regex.compile(definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.split_specials = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")").split

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each adjacent pair, with the id of the joined part in the low bits."""
        pairs = left << ID_BITS | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranked[at], NONE)

    def words(self, chunk: str) -> list[str]:
        """The normalised words of a chunk; a special token's string is a word of its own."""
        if "<|" not in chunk:
            return self.split(chunk)
        parts = self.split_specials(chunk)
        return list(chain.from_iterable([p] if p in self.specials else self.split(p) for p in parts))

    def split(self, chunk: str) -> list[str]:
        # str.lower would make a last capital sigma a final one.
        plain = chunk.lower() if chunk.isascii() else unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return [plain] if plain.isalpha() else self.find_words(plain)

    def merge_short(self, parts: np.ndarray) -> np.ndarray:
        """Merge each row of parts (-1 after its end): join the leftmost pair of least rank, until none has one."""
        out, rows = parts.copy(), np.arange(len(parts))
        ranks = self.ranks(parts[:, :-1], parts[:, 1:])
        column = np.arange(parts.shape[1])
        while len(rows):
            best = ranks.argmin(1)
            found = ranks[np.arange(len(rows)), best]
            live = found < NONE
            if not live.all():
                out[rows[~live]] = parts[~live]
                rows, parts, ranks, best, found = rows[live], parts[live], ranks[live], best[live], found[live]
                if not len(rows):
                    break
            own, cut = np.arange(len(rows)), best[:, None]
            # Drop the boundary after the best place, then look up the ranks on both sides of the joined part.
            parts = np.take_along_axis(parts, np.minimum(column + (column > cut), len(column) - 1), 1)
            parts[:, -1] = -1
            parts[own, best] = found & ((1 << ID_BITS) - 1)
            ranks = np.take_along_axis(ranks, np.minimum(column[:-1] + (column[:-1] > cut), len(column) - 2), 1)
            ranks[:, -1] = NONE
            for side in (np.maximum(best - 1, 0), np.minimum(best, len(column) - 2)):
                ranks[own, side] = self.ranks(parts[own, side], parts[own, side + 1])
        return out

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in n log n steps: a heap of ranked pairs over linked parts."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        lookup = {int(p): int(r) for p, r in zip(self.pairs, self.ranked)}
        pair = lambda i, j: parts[i] << ID_BITS | parts[j]
        heap = [(r, i, pair(i, i + 1)) for i in range(n - 1) if (r := lookup.get(pair(i, i + 1))) is not None]
        heapq.heapify(heap)
        while heap:
            ranked, i, was = heapq.heappop(heap)
            j = after[i]
            if j >= n or parts[i] < 0 or pair(i, j) != was:
                continue
            parts[i], parts[j] = ranked & ((1 << ID_BITS) - 1), -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := lookup.get(pair(a, b))) is not None:
                    heapq.heappush(heap, (r, a, pair(a, b)))
        return [p for p in parts if p >= 0]

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Token ids of each normalised word."""
        coded = [w.encode() for w in words]
        sizes = np.array([len(c) for c in coded], np.int64)
        starts = np.concatenate(([0], np.cumsum(sizes)))
        raw = np.frombuffer(b"".join(coded) + b"\0" * SHORT, np.uint8)
        rows, values = [], []
        for width in (2, 4, 8, 12, 16, 32, SHORT):
            own = np.flatnonzero((sizes <= width) & (sizes > (rows[-1][0] if rows else 0)))
            column = np.arange(width)
            parts = np.where(column < sizes[own, None], self.inner[raw[starts[own, None] + column]], -1)
            parts[np.arange(len(own)), sizes[own] - 1] = self.last[raw[starts[own + 1] - 1]]
            merged = self.merge_short(parts)
            rows.append((width, own, (merged >= 0).sum(1)))
            values.append(merged[merged >= 0])
        for i in np.flatnonzero(sizes > SHORT):
            data = np.frombuffer(coded[i], np.uint8)
            merged = self.merge_long([*self.inner[data[:-1]].tolist(), int(self.last[data[-1]])])
            rows.append((0, np.array([i]), np.array([len(merged)])))
            values.append(np.array(merged))
        for i in (i for i, w in enumerate(words) if w in self.specials):
            rows.append((0, np.array([i]), np.array([1])))
            values.append(np.array([self.specials[words[i]]]))
        order = np.concatenate([own for _, own, _ in rows])
        lengths = np.concatenate([n for _, _, n in rows])
        found = lists(lengths, pa.array(np.concatenate(values).astype(np.int32)))
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(order))
        return found.take(pa.array(place))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; a special token's string becomes that token, null has no tokens."""
        hashes, offsets = word_hashes(texts)
        raw, starts, ends, _ = word_spans(texts)
        _, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        data = raw.tobytes()
        number: dict[str, int] = {}
        count, flat = [], []
        for a, b in zip(starts[first].tolist(), ends[first].tolist()):
            words = self.words(data[a:b].decode())
            count.append(len(words))
            flat += [number.setdefault(w, len(number)) for w in words]
        ids = self.encode_words(list(number)).take(pa.array(flat, pa.int64()))
        chunks = lists(ids.offsets.to_numpy()[np.cumsum([0, *count])], ids.flatten(), ends=True).take(pa.array(inverse))
        return lists(chunks.offsets.to_numpy()[offsets], chunks.flatten(), ends=True)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens' strings with a space between; this vocabulary defines no other joining."""
        return joined(ids, self.tokens)


def lists(sizes: np.ndarray, values: pa.Array, ends: bool = False) -> pa.LargeListArray:
    """Split ``values`` into lists of the given sizes, or at the given offsets."""
    offsets = sizes if ends else np.concatenate(([0], np.cumsum(sizes)))
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), values)


def joined(ids: pa.ListArray, strings: pa.Array) -> pa.Array:
    """For each list of ids, their strings with a space between."""
    ids = ids.fill_null([]) if ids.null_count else ids
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets.cast(pa.int32()), strings.take(ids.values)), " ")


def load(folder: str | None = None, name: str = VOCABULARY) -> Codec:
    """Read a vocabulary from ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return Codec(json.load(f))


DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def encode(docs: DataFrame, codec: Codec, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each text as an integer array."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([codec.encode(part).cast(pa.list_(pa.int32())) for _, part in pieces(texts, BLOCK_BYTES)]
                                or [pa.array([], pa.list_(pa.int32()))])

    return docs.withColumn(ids, encoded(F.col(f"`{text}`")))


def decode(docs: DataFrame, codec: Codec, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """Add the decoded text of each token array; null decodes to an empty text."""

    @F.arrow_udf("string")
    def decoded(arrays: pa.Array) -> pa.Array:
        return codec.decode(arrays).cast(pa.string())

    return docs.withColumn(text, decoded(F.col(f"`{ids}`")))


def round_trip_digests(docs: DataFrame, codec: Codec, text: str = "text") -> DataFrame:
    """Replace the text column by its token count and the SHA-256 of its ids and decoded text.

    Two runs, or two implementations, agree on a corpus if these agree; the ids
    themselves never leave the task.
    """
    keep = passed_through(docs, text, DIGESTS)
    docs = docs.select(text, *(F.col(f"`{f.name}`") for f in keep))

    def digests(batches):
        numbers = pa.array([str(i) for i in range(len(codec.tokens))], pa.string())
        digest = lambda strings: pa.array([hashlib.sha256(s.as_buffer()).hexdigest() for s in strings], pa.string())
        for batch in batches:
            for first, texts in pieces(batch.column(0), BLOCK_BYTES):
                ids = codec.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, len(texts)).columns[1:], pc.list_value_length(ids).cast(pa.int64()),
                     digest(joined(ids, numbers)), digest(codec.decode(ids))],
                    names=[*(f.name for f in keep), "n_tokens", "ids_sha256", "decoded_sha256"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in keep]
    return docs.mapInArrow(digests, ", ".join([*columns, DIGESTS]))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return the digests of both."""
    return round_trip_digests(read_table(spark, data_dir, "documents").select("doc_id", "text"), load())
