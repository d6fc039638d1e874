"""Find licence texts in documents, whole or edited.

Each licence text is fingerprinted by winnowing: of every few neighbouring
three-word sequences the one of least hash stands for all.  The fingerprints are an
inverted index from hash to licence and place.  A document's own fingerprints look up candidate passages, and
a banded word alignment reports how much of the licence text each passage covers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunna.llm.alignment import MATCH, align
from bunna.llm.rows import passed_through
from bunna.llm.words import ngram_hashes, pieces, word_spans, word_hashes
from bunna.sources.tables import read_table

#: Short name, name and versions of the GNU licences.
GNU = [("GPL", "General", ["2", "3"]), ("LGPL", "Lesser General", ["2.1", "3"]), ("AGPL", "Affero General", ["3"])]
#: Conditions of the Creative Commons licences, short and long.
CREATIVE_COMMONS = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
#: The conditions that the BSD licences have in common.
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
       "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
       "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
       "in the documentation and/or other materials provided with the distribution.")


def license_notices() -> list[tuple[str, str]]:
    """Licence and a text that declares it, for each version and each relative: short statements and the usual notices."""
    notices = [
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                       "compliance with the License. You may obtain a copy of the License at"),
        ("MIT", "Released under the MIT License."),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files (the \"Software\"), to deal in the Software without restriction"),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                "provided that the above copyright notice and this permission notice appear in all copies."),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                    "distributed with this file, You can obtain one at"),
        ("BSD-2-Clause", BSD),
        ("BSD-3-Clause", f"{BSD} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                         "products derived from this software without specific prior written permission."),
    ]
    for short, name, versions in GNU:
        for version in versions:
            license = f"{short}-{version}" + ("" if "." in version else ".0")
            notices += [
                (license, f"This work is licensed under the GNU {name} Public License, version {version}."),
                (license, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
                          f"Public License as published by the Free Software Foundation, either version {version} of the License"),
            ]
    for short, name in CREATIVE_COMMONS:
        notices += [(f"CC-{short}-4.0", f"Licensed under CC {short} 4.0."),
                    (f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.")]
    return notices


SEQUENCE_WORDS, WINDOW = 3, 3
#: How far a passage's words may shift against the licence text.
BAND = 8
COVERAGE = 0.75
PAIRS_AT_ONCE = 256
FINDS = "license string, coverage double, start long, end long, passage string"


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes that are the least of some window; a short run is one window."""
    if len(hashes) <= WINDOW:
        return np.flatnonzero(hashes == hashes.min()) if len(hashes) else np.zeros(0, int)
    least = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW).min(1)
    chosen = np.zeros(len(hashes), bool)
    for k in range(WINDOW):
        chosen[k : k + len(least)] |= hashes[k : k + len(least)] == least
    return np.flatnonzero(chosen)


def index(licenses: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """(hashes, licence numbers, places) sorted by hash, and the words of each licence text."""
    rows, texts = [], []
    for number, (_, text) in enumerate(licenses):
        words, offsets = word_hashes(pa.array([text]), lower=True, punctuation=False)
        grams, _ = ngram_hashes(words, offsets, SEQUENCE_WORDS)
        rows += [(grams[at], number, at) for at in winnow(grams)]
        texts.append(words)
    rows.sort()
    hashes, numbers, places = zip(*rows)
    return np.array(hashes, np.uint64), np.array(numbers), np.array(places), texts


def scan(docs: DataFrame, licenses: list[tuple[str, str]] | None = None, text: str = "text") -> DataFrame:
    """One row for each licence text found, in place of the text column.

    ``licenses`` holds pairs of a licence and a text of it, whole licences or notices; by default ``license_notices()``.
    Adds ``license``, ``coverage`` (share of the perfect alignment score), ``start`` and ``end`` (characters) and
    ``passage``.  Of overlapping finds the one with
    the best alignment counts, which tells versions and relatives apart.  Null and empty
    texts have none.  Other columns pass through.
    """
    licenses = license_notices() if licenses is None else licenses
    keep = passed_through(docs, text, FINDS)
    docs = docs.select(text, *(F.col(f"`{f.name}`") for f in keep))
    hashes, numbers, places, texts = index(licenses)
    few = np.zeros(1 << 16, bool)
    few[hashes >> np.uint64(48)] = True

    def candidates(part: pa.Array) -> tuple[np.ndarray, list[tuple[int, int, int, int]]]:
        """The words of ``part`` and (text, licence, first word, last word) of passages to align."""
        words, ends = word_hashes(part, lower=True, punctuation=False)
        grams, offsets = ngram_hashes(words, ends, SEQUENCE_WORDS)
        chosen = winnow(grams)
        chosen = chosen[few[grams[chosen] >> np.uint64(48)]]
        low, high = (np.searchsorted(hashes, grams[chosen], side) for side in ("left", "right"))
        found = []
        for at, a, b in zip(chosen[high > low], low[high > low], high[high > low]):
            row = int(np.searchsorted(offsets, at, "right")) - 1
            found += [(row, int(numbers[k]), int(at - offsets[row] - places[k])) for k in range(a, b)]
        passages: list[list[int]] = []
        for row, number, diagonal in sorted(found):
            if passages and passages[-1][:2] == [row, number] and diagonal - passages[-1][3] <= BAND:
                passages[-1][3] = diagonal
            else:
                passages.append([row, number, diagonal, diagonal])
        spans = [(row, number, max(ends[row], ends[row] + a - BAND), min(ends[row + 1], ends[row] + b + len(texts[number]) + BAND))
                 for row, number, a, b in passages]
        return words, spans

    def finds(batches):
        for batch in batches:
            for first, part in pieces(batch.column(0)):
                words, spans = candidates(part)
                matches = []
                for k in range(0, len(spans), PAIRS_AT_ONCE):
                    some = spans[k : k + PAIRS_AT_ONCE]
                    lengths = max(b - a - len(texts[n]) for _, n, a, b in some)
                    aligned = align([texts[n] for _, n, _, _ in some], [words[a:b] for _, _, a, b in some], max(BAND, lengths))
                    matches += [(row, -score, a + start, a + end, n) for (row, n, a, _), (score, _, _, start, end) in zip(some, aligned)
                                if score >= COVERAGE * MATCH * len(texts[n])]
                if not matches:
                    continue
                raw, starts, stops, ends = word_spans(part, punctuation=False)
                beginnings = np.concatenate(([0], np.cumsum([len((t.as_py() or "").encode()) + 1 for t in part])))
                rows, kept = [], []
                for row, score, a, b, n in sorted(matches):
                    if any(r == row and a < y and x < b for r, x, y in kept):
                        continue
                    kept.append((row, a, b))
                    before = len(raw[beginnings[row] : starts[a]].tobytes().decode())
                    passage = raw[starts[a] : stops[b - 1]].tobytes().decode()
                    rows.append((row, licenses[n][0], -score / (MATCH * len(texts[n])), before, before + len(passage), passage))
                own, *columns = zip(*rows)
                types = [pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(own)) for c in batch.slice(first, len(part)).columns[1:]), *map(pa.array, columns, types)],
                    names=[*(f.name for f in keep), "license", "coverage", "start", "end", "passage"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in keep]
    return docs.mapInArrow(finds, ", ".join([*columns, FINDS]))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence text in the documents, with how much of it is there and where."""
    return scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
