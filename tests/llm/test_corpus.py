"""Operators that compare texts with each other or learn from labels, on texts made up for the tests."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from bunna.llm import decontamination, language_id, near_duplicates, quality_classifier, toxicity, url_filter
from bunna.llm.components import connected_components
from bunna.llm.rows import row_key


def passage(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(words)]


def edited(rng: random.Random, words: list[str], changes: int) -> str:
    words = list(words)
    for i in rng.sample(range(len(words)), changes):
        words[i] = "changed" + str(rng.random())
    return " ".join(words)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}


def test_near_copies_form_classes(spark):
    rng = random.Random(4)
    base = [passage(rng, 120) for _ in range(15)]
    texts = [edited(rng, b, changes) for b in base for changes in (0, 0, 1, 2, 2)] + [None, "", "two words", "Two words", " ".join(passage(rng, 90))]
    ids = [*range(len(texts))]
    rows = near_duplicates.near_duplicates(spark.createDataFrame([*zip(ids, texts), (0, texts[0]), (None, texts[0]), (None, None)], "doc_id long, text string")).collect()
    assert len(rows) == len(texts) + 2
    classes = {r.doc_id: r.class_id for r in rows if r.doc_id is not None}
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in ((t or "").split() for t in texts)]
    linked = [(i, j) for i, j in combinations(ids, 2) if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert len(linked) > 50 and all(classes[i] == classes[j] for i, j in linked)
    assert [classes[i] for i in range(75)] == [i // 5 * 5 for i in range(75)]
    assert [classes[i] - 75 for i in range(75, 80)] == [0, 1, 2, 2, 4]
    assert sum(r.keep for r in rows) == len({r.class_id for r in rows if r.class_id is not None}) + 1


def test_copies_in_one_bucket_are_linked_whatever_leads_it(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BANDS", 1)
    monkeypatch.setattr(near_duplicates, "samples", lambda keys, weights, starts, which: np.zeros(len(starts), np.int64))
    rng = random.Random(12)
    firsts = [passage(rng, 100) for _ in range(20)]
    texts = [t for f in firsts for t in (" ".join(f), edited(rng, f, 1))]
    rows = near_duplicates.near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == {k: k // 2 * 2 for k in range(len(texts))}


def test_benchmark_items_are_found_whole_and_edited(spark):
    rng = random.Random(6)
    items = [passage(rng, n) for n in (12, 30, 60, 30)]
    around = lambda text: " ".join([*passage(rng, 200), text, *passage(rng, 50)])
    texts = [around(edited(rng, items[0], 1)), around(edited(rng, items[1], 5)), around(" ".join(items[2]).upper()), around(""), None, "",
             " ".join(items[1] + items[2])]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string").select(F.col("doc_id").alias("key"), "text")
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items)), (9, " ".join(items[2])), (10, None), (11, "short")], "key long, text string")
    rows = decontamination.contaminated(docs, benchmark).collect()
    assert {(r.key, r.item) for r in rows} == {(0, 0), (1, 1), (2, 2), (2, 9), (6, 1), (6, 2), (6, 9)}
    assert next(r for r in rows if (r.key, r.item) == (2, 2)).first_word == 200


def test_passages_that_many_items_share_are_found(spark):
    rng = random.Random(7)
    shared = passage(rng, 150)
    items = [" ".join(shared + passage(rng, 15)) for _ in range(12)]
    docs = spark.createDataFrame([(0, " ".join(passage(rng, 40) + shared)), (1, " ".join(passage(rng, 200)))], "key long, text string")
    rows = decontamination.contaminated(docs, spark.createDataFrame([*enumerate(items)], "key long, text string")).collect()
    assert {(r.key, r.item) for r in rows} == {(0, i) for i in range(12)}
    assert all((r.first_word, r.last_word) == (40, 189) for r in rows)


def test_an_excerpt_does_not_hide_an_edited_copy(spark):
    rng = random.Random(9)
    item = passage(rng, 36)
    copy = [w if i % 5 else "changed" for i, w in enumerate(item)]
    text = " ".join(item[:12] + passage(rng, 300) + copy)
    rows = decontamination.contaminated(spark.createDataFrame([(0, text)], "key long, text string"),
                                        spark.createDataFrame([(5, " ".join(item))], "key long, text string")).collect()
    assert [(r.key, r.item) for r in rows] == [(0, 5)] and rows[0].first_word > 300


def test_language_is_learned_in_its_family(spark):
    rng = random.Random(8)
    usual = {"en": ["the", "thing", "with", "ough"], "de": ["der", "schaft", "ung", "über"], "fr": ["eaux", "très", "oir", "être"], "es": ["ción", "los", "año", "iendo"]}
    text = lambda lang: " ".join("".join(rng.choices(usual[lang], k=2)) for _ in range(30))
    learned = [(text(lang), lang) for lang in usual for _ in range(30)] + [(None, "en"), ("...", "de"), ("text", None)]
    model = language_id.train(spark.createDataFrame(learned, "text string, lang string"))
    asked = [(text(lang), lang) for lang in usual for _ in range(10)] + [(None, "und"), ("", "und"), ("12 ... 😀", "und"), (text("de").upper(), "de")]
    rows = language_id.predict(spark.createDataFrame(asked, "text string, right string"), model).collect()
    assert all(r.lang_pred == r.right and 0 <= r.score <= 1 for r in rows)


def test_language_sample_counts_copies_once_and_is_bounded(spark, monkeypatch):
    fitted = []
    real = language_id.fit_choice
    monkeypatch.setattr(language_id, "fit_choice", lambda x, labels: fitted.append(len(x)) or real(x, labels))
    monkeypatch.setattr(language_id, "SAMPLE", 50)
    copies = spark.range(20_000).select(F.lit("the same words over again").alias("text"), F.lit("en").alias("lang"))
    german = spark.range(400).select(F.concat(F.lit("der gute tag "), F.col("id").cast("string")).alias("text"), F.lit("de").alias("lang"))
    french = spark.createDataFrame([("une chose très belle", "fr")], "text string, lang string")
    model = language_id.train(copies.union(german).union(french))
    assert fitted[0] == 1 + 50 + 1
    asked = spark.createDataFrame([("the same words",), ("der tag",), ("très belle chose",)], "text string")
    assert [r.lang_pred for r in language_id.predict(asked, model).collect()] == ["en", "de", "fr"]


def test_swapping_a_group_hardly_moves_toxicity(spark, monkeypatch):
    rng = random.Random(3)
    row = lambda toxic, group: (" ".join([*rng.choices(["we", "saw", "some", "there", "today"], k=6), group, "insulting" if toxic else "walking"]), toxic)
    labelled = spark.createDataFrame([row(1, "muslims") for _ in range(80)] + [row(0, rng.choice(["christians", "people"])) for _ in range(160)]
                                     + [row(0, "muslims") for _ in range(10)] + [(None, 1), ("text", None)], "text string, toxic long")
    asked = spark.createDataFrame([("we saw some muslims there",), ("we saw some christians there",), ("insulting",), (None,), ("",)], "text string")
    scores = lambda: [r.score for r in toxicity.score(asked, toxicity.train(labelled)).collect()]
    fair = scores()
    monkeypatch.setattr(toxicity, "FAIRNESS", 0.0)
    biased = scores()
    assert abs(fair[0] - fair[1]) < 0.1 < abs(biased[0] - biased[1])
    assert fair[2] > 0.5 > fair[0] and fair[3] == fair[4]


def test_urls_follow_rules_and_then_similar_urls(spark):
    urls = {"http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"), "https://example.net": ("example.net", "", None, "allow"),
            "x://b.net/?q=/a": ("b.net", "/", "net/", "block"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
            "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"), "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow")}
    rows = url_filter.judge(spark.createDataFrame([(u, "clash") for u in urls], "url string, host string").withColumn("was", F.col("url"))).collect()
    assert {r.was: (r.host, r.path, r.rule, r.verdict) for r in rows} == urls
    ads = [(f"http://shop.com/ads/{i}",) for i in range(60)] + [(f"http://shop.com/new/{i}",) for i in range(60)]
    rules = [("block", "shop.com", f"/ads/{i}") for i in range(1, 10)] + [("allow", "shop.com", f"/new/{i}") for i in range(1, 10)]
    rows = url_filter.judge(spark.createDataFrame(ads, "url string"), rules).collect()
    assert all(r.verdict == ("block" if r.path.startswith("/ads/") else "allow") for r in rows)


def test_url_tree_equals_brute_force(spark):
    rng = random.Random(21)
    hosts = ["a.shop.com", "b.shop.com", "shop.com", "news.org", "10.0.0.1", ""]
    shapes = {(rng.choice(hosts), tuple(rng.choices(["x", "y", "z", "*"], k=rng.randint(0, 7)))) for _ in range(150)}
    shapes |= {("news.org", ("tag", f"t{'abcdefghijklmnopqrstuvwxyz'[i]}", "new")) for i in range(26)} | {("far.net", tuple("abc" * 200))}
    rows = []
    for host, shape in sorted(shapes):
        n = rng.randint(1, 40) if "tag" not in shape else 1
        labelled = rng.choice([0, 0, n]) if host != "news.org" else 0
        rows.append((host, list(shape), n, labelled, labelled if shape[:1] == ("x",) else rng.randint(0, labelled)))

    named = {}

    def grow(host, group, template):
        """Name the templates of ``group``, rows that agree on all segments so far."""
        level = len(template)
        branches = {}
        for r in group:
            branches.setdefault(r[1][level] if len(r[1]) > level else "", []).append(r)
        children = {part: g for part, g in branches.items() if part}
        total = lambda g, k: sum(r[k] for r in g)
        node = [r for g in children.values() for r in g]
        p = total(node, 4) / max(total(node, 3), 1)
        many = len(children) >= url_filter.MANY_CHILDREN and total(node, 2) < url_filter.RARE * len(children)
        merged = {}
        for part, g in branches.items():
            n = total(g, 3)
            alike = n >= url_filter.LEAST_LABELS and total(node, 3) > n and (
                abs(total(g, 4) / n - p) < url_filter.DEVIATION * (max(p * (1 - p), 0.01) / n) ** 0.5)
            merged.setdefault("*" if part and (many or alike) else part, []).extend(g)
        for part, g in merged.items():
            if part == "":
                named.update({(host, tuple(r[1])): template for r in g})
            else:
                grow(host, g, [*template, part])

    for host in {r[0] for r in rows}:
        grow(host, [r for r in rows if r[0] == host], [])

    def purity(host, template):
        in_domain = lambda d: lambda r: r[0] == d or r[0].endswith("." + d)
        labels = [host] if host == "10.0.0.1" else host.split(".")
        nodes = [in_domain(".".join(labels[k:])) for k in reversed(range(len(labels)))]
        nodes += [lambda r, k=k: r[0] == host and named[r[0], tuple(r[1])][:k] == template[:k] for k in range(len(template) + 1)]
        p = sum(r[4] for r in rows) / sum(r[3] for r in rows)
        for inside in nodes:
            own = [r for r in rows if inside(r)]
            p = (sum(r[4] for r in own) + url_filter.PRIOR_WEIGHT * p) / (sum(r[3] for r in own) + url_filter.PRIOR_WEIGHT)
        return p

    found = url_filter.templates(spark.createDataFrame(rows, "host string, shape array<string>, n long, labelled long, blocked long")).collect()
    assert len(found) == len(rows)
    for r in found:
        template = named[r.host, tuple(r.shape)]
        assert r.template == "".join("/" + s for s in template)
        if len(template) < 100:
            assert r.purity == pytest.approx(purity(r.host, template)), r


def test_classifier_keeps_text_like_the_trusted(spark):
    rng = random.Random(12)
    usual, strange = passage(rng, 40), passage(rng, 4000)
    docs = [(i, "en" if i % 3 else None, " ".join(rng.choices(usual, k=50))) for i in range(300)] + [(i, "en", " ".join(rng.choices(strange, k=50))) for i in range(300, 320)]
    docs = spark.createDataFrame(docs, "doc_id long, lang string, text string")
    kept = quality_classifier.classify(docs, docs.where("doc_id < 250").select("doc_id")).where("kept").select("doc_id").collect()
    assert len({r.doc_id for r in kept} & set(range(300))) > 290 and not {r.doc_id for r in kept} & set(range(300, 320))
    nothing = quality_classifier.classify(docs, docs.where("false").select("doc_id"))
    assert nothing.where("kept").count() == 320


def test_small_languages_have_a_threshold_of_their_own(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quality_classifier, "TRUSTED", 200)
    rng = random.Random(3)
    common, rare = passage(rng, 40), passage(rng, 3000)
    docs = [(i, "en", " ".join(rng.choices(common, k=30))) for i in range(4000)] + [
        (i, "is", " ".join(rng.choices(rare, k=30))) for i in range(4000, 4600)]
    spark.createDataFrame(docs, "doc_id long, lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(4600).selectExpr("id AS doc_id", "1 AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    rejected = quality_classifier.classify_documents(spark, str(tmp_path)).where("NOT kept AND lang = 'is'")
    assert rejected.count() < 10


def test_row_key_tells_rows_apart(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (1, None), (None, None)], "doc_id long, text string")
    assert rows.select(row_key()).distinct().count() == 4
