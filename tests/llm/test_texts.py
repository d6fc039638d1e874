"""Operators on single texts against brute force, on texts made up for the tests."""

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bunna.llm import bpe, license_scan, lm_scoring, quality_rules
from bunna.llm.hashtable import shared_folder
from bunna.llm.words import pieces, word_hashes

WORD = re.compile("[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "\u00a0", "É é\u2003x", "a" * 5000, "the cat sat\x1fon the\x0bmat 😀", "x " * 3000]
SCHEMA = "doc_id long, text string, score string"


def made_up(n: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 12))) for _ in range(60)] + ["|", "A#b", "$$$", "The"]
    lines = [" ".join(rng.choices(words, k=rng.randint(0, 14))) for _ in range(12)]
    return ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up(60) + ODD + ODD[-2:]
    return spark.createDataFrame([(i if i % 7 else None, t, "kept aside") for i, t in enumerate(texts)], SCHEMA).repartition(3).checkpoint()


def test_word_hashes_tell_words_apart():
    texts = made_up(40) + [t or "" for t in ODD]
    hashes, offsets = word_hashes(pa.array(texts), lower=True)
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for t in texts for w in WORD.findall(t)]
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))
    assert np.diff(offsets).tolist() == [len(WORD.findall(t)) for t in texts]


def test_quality_measures_equal_brute_force(docs):
    def expected(text):
        words = WORD.findall(text or "")
        places: dict = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))

    rows = quality_rules.measure(docs.withColumn("copy", docs.text)).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(r.copy), r.copy


def test_different_words_are_counted_over_the_whole_text(spark):
    rng = random.Random(8)
    varied = [f"word{i}" for i in range(200)]
    texts = [varied + rng.choices(varied[:5], k=1790), varied * 10, varied[:150], varied + varied[:1], []]
    rows = quality_rules.measure(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "id long, text string"))
    votes = rows.select("id", "n_different_words", quality_rules.vote("few_different_words").alias("vote")).orderBy("id").collect()
    assert [r.vote for r in votes] == [-1, 1, 1, 1, 0]
    assert [r.n_different_words for r in votes] == [245, 2000, 150, 400, 0]


def test_quality_rules_reject_what_most_rules_find_bad(spark):
    rng = random.Random(5)
    plain = [" ".join("".join(rng.choices("etaoin", k=5)) for _ in range(80)) for _ in range(60)]
    noisy = [t.upper().replace(" ", "!!$$$ ") for t in plain[:8]]
    rows = quality_rules.judge(spark.createDataFrame(list(enumerate(plain + noisy)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(60))


def test_tokens_equal_the_tokenizer_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    library.no_truncation()
    library.no_padding()
    rng = random.Random(2)
    signs = [chr(c) for c in [*range(0, 0x250), *range(0x300, 0x340), 0x3A3, 0x3C3, 0x1F600, 0x130, 0xB2, 0x3000]] + ["<|endoftext|>", "<|", "'LL", " "] * 20
    texts = ODD + made_up(20) + ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(500)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = bpe.decode(bpe.encode(docs, bpe.load()), bpe.load(), text="decoded").collect()
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_encoding_large_batches_takes_bounded_memory():
    """Encoding a batch takes memory for one block of its texts, not for all of them."""
    codec = bpe.load()
    texts = pa.array([" ".join(f"word{i % 997}" for i in range(n, n + 10_000)) for n in range(200)])
    tracemalloc.start()
    for _, part in pieces(texts, bpe.BLOCK_BYTES):
        codec.encode(part)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts.nbytes > 15 << 20 and peak < 4 * texts.nbytes


def test_word_model_is_a_distribution_and_equals_brute_force(spark, docs):
    model = lm_scoring.train(docs.select("text"), shared_folder(spark, "test_model"))
    tokens = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(t or "")] + [None]
    texts = [tokens(r.text) for r in docs.collect()]
    words = Counter(w for t in texts for w in t)
    pairs = Counter(p for t in texts for p in zip([None, *t], t))
    assert (model["tokens"], model["words"], model["pairs"]) == (sum(words.values()), len(words), len(pairs))

    before, (d, e) = Counter(w for _, w in pairs), (model["pair_discounts"], model["word_discounts"])
    freed = {v: sum(d[min(c, 3)] for (a, _), c in pairs.items() if a == v) / words[v] for v in words}
    left = sum(e[min(c, 3)] for c in before.values()) / len(pairs)
    alone = lambda w: (before[w] - e[min(before[w], 3)] if w in words else 0) / len(pairs) + left / (len(words) + 1)
    p = lambda w, v: (pairs[v, w] - d[min(pairs[v, w], 3)] if pairs[v, w] else 0) / max(words[v], 1) + freed.get(v, 1) * alone(w)
    for v in ["the", None, "unseen word"]:
        assert sum(p(w, v) for w in [*words, "another unseen word"]) == pytest.approx(1)

    asked = spark.createDataFrame([(i, t, "") for i, t in enumerate(made_up(30, seed=9) + ODD)], SCHEMA)
    source = {r.doc_id: r.text for r in asked.collect()}
    for r in lm_scoring.score(asked, model).collect():
        t = tokens(source[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(t), sum(w in words for w in t))
        assert r.base_score == pytest.approx(sum(math.log10((words[w] + 1) / (model["tokens"] + len(words) + 1)) for w in t))
        assert r.score == pytest.approx(sum(math.log10(p(w, v)) for v, w in zip([None, *t], t)), rel=1e-4)


def test_versions_and_relatives_of_licences_are_told_apart(spark):
    notices = license_scan.license_notices()
    later = ", or (at your option) any later version. See the file COPYING."
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}Public License as published by the Free Software Foundation; either version {} of the License" + later
    asked = [(license, f"File one. {text} and more words") for license, text in notices] + [
        ("GPL-2.0", gnu.format("program", "General ", "2")), ("GPL-3.0", gnu.format("program", "General ", "3")),
        ("AGPL-3.0", gnu.format("program", "Affero General ", "3")), ("LGPL-2.1", gnu.format("library", "Lesser General ", "2.1")),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.\nIf a copy of the MPL was not distributed "
                    "with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.")]
    found = {}
    for r in license_scan.scan(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(asked)], "doc_id long, text string")).collect():
        found.setdefault(r.doc_id, []).append(r.license)
    assert {i: found.get(i) for i in range(len(asked))} == {i: [license] for i, (license, _) in enumerate(asked)}


def test_licences_are_found_whole_and_edited(spark):
    texts = [*ODD, "é Released under the MIT License. More text", "x. Released under  the mit LICENSE", "The library is under repair; a license is not here",
             "Licensed under the well known Apache License, Version 2.0."]
    rows = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id - len(ODD): r for r in rows}
    assert {k: r.license for k, r in found.items()} == {0: "MIT", 1: "MIT", 3: "Apache-2.0"}
    assert all(texts[r.doc_id][r.start : r.end] == r.passage for r in rows)
    assert found[0].coverage == 1 and found[3].coverage < 1
