"""Local alignment of many pairs of word sequences at once (Smith-Waterman)."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def padded(sequences: list[np.ndarray], filler: int) -> np.ndarray:
    """Sequences of word hashes as the rows of a matrix."""
    out = np.full((len(sequences), max(map(len, sequences), default=0)), filler, np.uint64)
    for row, s in zip(out, sequences):
        row[: len(s)] = s
    return out


def best_ends(a: np.ndarray, b: np.ndarray, band: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(score, end in a, end in b) of the best local alignment of each row pair; ends are exclusive.

    With ``band``, word i of a can only meet words i - band to i + band of b.
    """
    column = np.arange(b.shape[1])
    above = np.zeros((len(a), b.shape[1] + 1), np.int32)
    score, end_a, end_b = (np.zeros(len(a), np.int32) for _ in range(3))
    for i in range(a.shape[1]):
        here = np.maximum(above[:, :-1] + np.where(b == a[:, i, None], MATCH, MISMATCH), above[:, 1:] + GAP)
        # A run of gaps in this row costs the distance from where it starts.
        here = np.maximum(np.maximum.accumulate(here - GAP * column, 1) + GAP * column, 0)
        if band is not None:
            here[:, np.abs(column - i) > band] = 0
        above[:, 1:] = here
        at = here.argmax(1)
        top = here[np.arange(len(a)), at]
        better = top > score
        score[better], end_a[better], end_b[better] = top[better], i + 1, at[better] + 1
    return score, end_a, end_b


def align(a: list[np.ndarray], b: list[np.ndarray], band: int | None = None) -> list[tuple[int, int, int, int, int]]:
    """(score, start and end in a, start and end in b) of the best local alignment of each pair."""
    if not a:
        return []
    score, end_a, end_b = best_ends(padded(a, 0), padded(b, 1), band)
    # The same alignment read backwards from its end finishes where it starts.
    back_a = [s[:e][::-1] for s, e in zip(a, end_a)]
    back_b = [s[:e][::-1] for s, e in zip(b, end_b)]
    _, left_a, left_b = best_ends(padded(back_a, 0), padded(back_b, 1))
    return [tuple(map(int, x)) for x in zip(score, end_a - left_a, end_a, end_b - left_b, end_b)]
