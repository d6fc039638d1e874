"""Spelling variants, filter orders and repeated passages against brute force, on texts made up for the tests."""

import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import permutations

import pytest

from bunna.llm import filter_audit, repeated_passages, spelling_variants

DOCS = "doc_id long, text string, lang string"


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def expected_variants(counts: dict) -> dict:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(3)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choices("abehiqtéÿ", k=rng.randint(1, 9)))
        for _ in range(6):
            counts[word] = rng.choice([1, 3, 3, 7, 20, 60])
            at = rng.randint(0, len(word))
            word = word[:at] + rng.choice(["", "a", "i", "é"]) + word[at + rng.randint(0, 1):]
    long = "".join(rng.choices("ab", k=3000))
    counts |= {long: 9, long[:700] + long[701:]: 4, long[:39]: 5, long[:40]: 5, long[:41]: 12, "x" + long[1:41]: 5, "a" * 41: 3, "a" * 40: 6, "": 2}
    rows = [*((w, n, "other") for w, n in counts.items()), (None, 5, ""), (long, 2, "")]
    found = spelling_variants.group_variants(spark.createDataFrame(rows, "word string, n long, form string")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected_variants(counts)
    assert len(found) == len(counts)


def test_document_words_and_their_errors(spark, tmp_path):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcÉéß", k=rng.randint(1, 8))) for _ in range(40)] + ["Été", "ÉTÉ", "a×b", "naïve"]
    texts = [" ".join(rng.choices(vocabulary, k=80)) + rng.choice(["1x", "\nŁódź", ""]) for _ in range(60)] + [None, "", "12 34"]
    docs = [(i if i % 9 else None, t, "en") for i, t in enumerate(texts)]
    expected = Counter()
    for i, text, _ in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            draw = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            at = draw % len(run)
            expected[run if draw % 97 else run[:at] + run[at + 1:]] += 1
    frame = spark.createDataFrame(docs, DOCS)
    found = Counter()
    for r in spelling_variants.document_words(frame).collect():
        found[r.word] += r.n
    assert found == expected
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    counts = {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}
    found = spelling_variants.document_spelling_variants(spark, str(tmp_path)).collect()
    assert counts and {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected_variants(counts)


def test_filter_orders_equal_a_replay(spark, tmp_path):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary[: rng.choice([60, 300])], k=rng.choice([20, 99, 100, 150]))) for _ in range(50)]
    texts += [t.upper() for t in texts[:10]] + [t + " $" for t in texts[:20]] + texts[:25] + [None, "", None, "\u00a0 \x1f"]
    docs = [(i, t, rng.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]
    docs += [(None, texts[0], "en"), (None, "only here", "en"), docs[0], docs[3]]  # rows without an id, repeated rows
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    smallest = {}
    for i, text, _ in docs:
        key = text or ""
        smallest[key] = min(smallest.get(key, (True, 0)), (i is None, i or 0))
    failing = []
    for i, text, lang in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": smallest[text] != (i is None, i or 0)}
        failing.append((lang or "", {f for f, bad in fails.items() if bad}, *marks.get(i, (False, False))))
    expected, shapley = {}, Counter()
    for part in {f[0] for f in failing}:
        for order in map("".join, permutations("ABCDE")):
            left = [f for f in failing if f[0] == part]
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                every = [f for f in failing if f[0] == part and name in f[1]]
                shapley[part, name] += len(gone)
                expected[part, order, step] = (len(left), len(gone), len(every) - len(gone), sum(f[1] == {name} for f in every),
                                               sum(f[2] for f in gone), sum(f[3] for f in gone))
    rows = filter_audit.audit_document_filters(spark, str(tmp_path)).collect()
    assert len(rows) == len(expected) == 1800
    for r in rows:
        got = (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost)
        assert got == expected[r.part, r.filter_order, r.step], r
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def expected_cuts(texts: list, length: int = 400) -> list[tuple[list, bytes]]:
    data = [(t or "").encode() for t in texts]
    times = Counter(hash(d[i : i + length]) for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        spans = []
        for i in range(len(d) - length + 1):
            if times[hash(d[i : i + length])] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + length
                else:
                    spans.append([i, i + length])
        edges = [0, *(x for s in spans for x in s), len(d)]
        out.append((spans, b"".join(d[a:b] for a, b in zip(edges[::2], edges[1::2]))))
    return out


def test_repeated_passages_equal_brute_force(spark, tmp_path):
    rng = random.Random(7)

    def text(n):
        return "".join(rng.choices("abcdefgh é", k=n))

    shared, base = text(700), text(2500)
    texts = [text(900) + shared + text(50), shared + text(10), text(399), shared[:390], text(500) + shared[150:560] + text(500)]
    texts += [base] * 3
    for _ in range(25):  # edited copies
        at = rng.randint(0, 2400)
        texts.append(base[:at] + text(3) + base[at + rng.randint(0, 9):])
    texts += ["ab" * 900, "x" * 400, "y" * 401, None, "", "😀" * 100, "😀" * 101, (text(30) + "\n") * 40]
    huge = text(150_000)
    texts += [huge[:140_000] + huge[60_000:61_000] + huge[140_000:], text(77) + huge[125_000:140_000]]
    docs = [(i if i % 5 else None, t, "en") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(docs, DOCS).repartition(5)
    expected = expected_cuts(texts)
    assert sum(bool(spans) for spans, _ in expected) > 30
    found = repeated_passages.cut_repeated_passages(frame.withColumnRenamed("lang", "spans").withColumn("source", frame.text)).collect()
    assert sorted((r.source or "", r.n_bytes, [[s.start, s.end] for s in r.spans], bytes(r.kept)) for r in found) == sorted(
        (t or "", len((t or "").encode()), spans, kept) for t, (spans, kept) in zip(texts, expected))
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    rows = repeated_passages.document_repeated_passages(spark, str(tmp_path)).collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows) == sorted(
        (len((t or "").encode()), sum(b - a for a, b in spans), len(spans), sha256(kept).hexdigest()) for t, (spans, kept) in zip(texts, expected))


@pytest.mark.parametrize("job,columns", [
    (spelling_variants.document_spelling_variants, 6), (filter_audit.audit_document_filters, 10), (repeated_passages.document_repeated_passages, 5)])
def test_empty_tables_give_no_rows(spark, tmp_path, job, columns):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = job(spark, str(tmp_path))
    assert len(found.columns) == columns and found.collect() == []
