"""Words and word n-grams of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of anything but the space and the characters tab to carriage
return.  Hashing works on the bytes of a whole batch, so no Python string is made
per word.  Equal words have equal hashes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed together; a longer text is a piece of its own.
PIECE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Mask of the lowest k bytes, k from 0 to 8.
_LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, slice of ``texts``) with about ``size`` bytes of text each; texts stay whole."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def word_spans(texts: pa.Array, punctuation: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, starts, ends, offsets): where each word lies in the joined bytes of ``texts``.

    Words ``offsets[i]`` to ``offsets[i + 1]`` belong to text i.  A null text has none.
    Without ``punctuation``, ASCII signs separate words as spaces do.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    joined = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    _, at, data = joined.buffers()
    at = np.frombuffer(at, np.int64)[joined.offset : joined.offset + len(joined) + 1]
    raw = np.frombuffer(data, np.uint8)[: at[-1]] if len(joined) and data is not None else np.zeros(0, np.uint8)
    between = (raw == 32) | (raw - np.uint8(9) < 5)
    if not punctuation:
        between |= ~((raw | 32) - np.uint8(97) < 26) & ~(raw - np.uint8(48) < 10) & (raw < 128)
    edges = np.flatnonzero(between[1:] != between[:-1]) + 1
    if len(raw) and not between[0]:
        edges = np.concatenate(([0], edges))
    return raw, edges[0::2], edges[1::2], np.searchsorted(edges[0::2], at)


def word_hashes(texts: pa.Array, lower: bool = False, punctuation: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets) of the words of ``texts``; ``lower`` makes A-Z equal to a-z."""
    raw, starts, ends, offsets = word_spans(texts, punctuation)
    if lower:
        raw = raw + np.uint8(32) * (raw - np.uint8(65) < 26)
    padded = np.concatenate((raw, np.zeros(8, np.uint8)))
    eights = np.ndarray(len(raw) + 1, np.uint64, padded, strides=(1,))
    left = ends - starts
    h = mix((eights[starts] & _LOW_BYTES[np.minimum(left, 8)]) + left.astype(np.uint64) * _ODD)
    more = np.flatnonzero(left > 8)
    at = 8
    while len(more):  # the next eight bytes of the words that have them
        h[more] = combine(h[more], eights[starts[more] + at] & _LOW_BYTES[np.minimum(left[more] - at, 8)])
        at += 8
        more = more[left[more] > at]
    return h, offsets


def combine(*parts: np.ndarray) -> np.ndarray:
    """One hash for each row of aligned hash arrays; their order matters."""
    out = parts[0]
    for p in parts[1:]:
        out = mix(out) * _ODD + p
    return mix(out)


def ngram_hashes(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets) of the n-grams inside each text; a text under n words has none."""
    counts = np.diff(offsets)
    grams = np.maximum(counts - n + 1, 0)
    out = np.concatenate(([0], np.cumsum(grams)))
    if len(words) < n:
        return np.zeros(0, np.uint64), out
    h = combine(*(words[i : len(words) - n + 1 + i] for i in range(n)))
    at = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], grams)
    return h[at], out
