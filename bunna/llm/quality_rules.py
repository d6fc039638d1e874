"""Filter texts by quality rules that vote, weighted by how reliable each proves to be.

Each rule votes good or bad or abstains.  Nobody labels the texts: expectation
maximisation over the vote patterns estimates how often each rule votes which way on
good and on bad texts, and a text is kept when its posterior probability of being
good is at least one half.  Two plain faults reject a text whatever the rules say: too few
words, and too many words in repeated passages.

Everything runs as DataFrame expressions.  Texts are measured once; the estimation
works on the table of distinct vote patterns, of which there are at most 3 ** rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bunna.llm.rows import passed_through
from bunna.session import ensure_checkpoint_dir
from bunna.sources.tables import read_table

#: Words under which a text is rejected outright.
MIN_WORDS = 20
#: Percentage of words in repeated windows above which a text is rejected outright.
MAX_REPEATED_PERCENT = 30
#: Words of a window for finding repeated passages.
WINDOW = 8
#: Words of a block for counting different words: longer texts have no smaller share of them then.
BLOCK = 200
ROUNDS = 15

#: Rule: (measure, good at or below, bad above); between the two the rule abstains.
#: A measure that is undefined for a text is null, and the rule abstains.
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", 0.02, 0.2),
    "shouting": ("try_divide(n_capitals, word_chars)", 0.15, 0.4),
    "signs": ("try_divide(n_signs, n_words)", 0.4, 0.8),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.1, 0.3),
    "repeated_passages": ("try_divide(n_repeat_words, n_words)", 0.05, 0.2),
    "few_different_words": (f"1 - try_divide(n_different_words, least(n_words, {BLOCK}) * ceil(n_words / {BLOCK}))", 0.6, 0.75),
    "long_words": ("try_divide(word_chars, n_words)", 10, 15),
}

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, n_signs long, "
            "n_lines long, n_different_words long")
SPACE = r"[\\x20\\x09-\\x0D]"


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column by the counts that the rules use; null counts as empty."""
    keep = [F.col(f"`{f.name}`") for f in passed_through(docs, text, MEASURES)]
    named = lambda frame, **columns: frame.select(*keep, *(F.expr(e).alias(f"__{c}") for c, e in columns.items()))
    words = docs.select(*keep, F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("__text")).select(
        *keep, "__text", F.expr(f"filter(split(__text, '{SPACE}+'), w -> w != '')").alias("__words"))
    hashed = named(
        words,
        words="size(__words)",
        hashes="transform(__words, w -> xxhash64(w))",
        word_chars="length(array_join(__words, ''))",
        symbols="length(__text) - length(regexp_replace(__text, '[#*$%&|<>]+', ''))",
        capitals=r"length(__text) - length(regexp_replace(__text, '\\p{Lu}+', ''))",
        signs=r"length(regexp_replace(__text, '[\\p{L}\\s]+', ''))",
        lines=f"filter(split(__text, '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')",
    )
    rest = "__words, __word_chars, __symbols, __capitals, __signs".split(", ")
    following = ", ".join(f"__hashes[i + {k}]" for k in range(1, WINDOW))
    windows = hashed.select(
        *keep, *rest,
        F.expr("size(__lines)").alias("__lines"),
        F.expr("size(__lines) - size(array_distinct(__lines))").alias("__dup_lines"),
        # The last block ends with the text and may overlap the one before, so all blocks are full.
        F.expr(f"""aggregate(sequence(0, greatest(__words - 1, 0), {BLOCK}), 0, (sum, i) ->
            sum + size(array_distinct(slice(__hashes, greatest(least(i, __words - {BLOCK}), 0) + 1, {BLOCK}))))""").alias("__different"),
        F.expr(f"transform(slice(__hashes, 1, greatest(__words - {WINDOW - 1}, 0)), (h, i) -> xxhash64(h, {following}))").alias("__windows"),
    )
    rest += ["__lines", "__dup_lines", "__different"]
    # Equal windows are neighbours once sorted; their positions, in order, cover the repeated words.
    repeated = windows.select(*keep, *rest, F.expr("""
        CASE WHEN size(__windows) > size(array_distinct(__windows))
             THEN array_sort(transform(__windows, (w, i) -> struct(w AS w, i AS i))) END""").alias("__sorted"))
    places = repeated.select(*keep, *rest, F.expr("""
        array_sort(transform(
            filter(transform(__sorted, (s, k) -> struct(s.i AS i,
                       (k > 0 AND __sorted[greatest(k - 1, 0)].w = s.w)
                       OR (k < size(__sorted) - 1 AND __sorted[least(k + 1, size(__sorted) - 1)].w = s.w) AS twice)),
                   s -> s.twice),
            s -> s.i))""").alias("__at"))
    return places.select(
        *keep,
        *(F.col(a).cast("long").alias(b) for a, b in {
            "__words": "n_words", "__word_chars": "word_chars", "__symbols": "n_symbols", "__dup_lines": "n_dup_lines"}.items()),
        F.expr(f"""coalesce(aggregate(transform(__at, (p, k) ->
            CASE WHEN k < size(__at) - 1 THEN least({WINDOW}, __at[least(k + 1, size(__at) - 1)] - p) ELSE {WINDOW} END),
            0L, (sum, n) -> sum + n), 0L)""").alias("n_repeat_words"),
        *(F.col(a).cast("long").alias(b) for a, b in {
            "__capitals": "n_capitals", "__signs": "n_signs", "__lines": "n_lines", "__different": "n_different_words"}.items()),
    )


def vote(rule: str) -> Column:
    """1 for good, -1 for bad, 0 where the rule abstains."""
    measured, good, bad = RULES[rule]
    return F.expr(f"CASE WHEN {measured} <= {good} THEN 1 WHEN {measured} > {bad} THEN -1 ELSE 0 END").cast("int")


def posterior(prior: float, rates: dict[str, dict[int, tuple[float, float]]]) -> Column:
    """Probability that a text is good, from its votes; ``rates`` has P(vote | good), P(vote | bad)."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for rule, by_vote in rates.items():
        for v, (good, bad) in by_vote.items():
            odds += F.when(F.col(rule) == v, math.log(good / bad)).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def estimate(patterns: DataFrame) -> tuple[float, dict]:
    """Fit prior and vote rates to (one column for each rule, n) by expectation maximisation.

    The start takes a text with any bad vote for probably bad.  One pseudo-count for
    each vote keeps rates off zero, also for an empty table.
    """
    any_bad = F.least(*(F.col(r) for r in RULES)) < 0
    good = F.when(any_bad, 0.2).otherwise(0.95)
    for _ in range(ROUNDS):
        weigh = lambda seen, p: F.coalesce(F.sum(F.when(seen, F.col("n") * p)), F.lit(0.0))
        sides = {"good": good, "bad": 1 - good}
        sums = patterns.agg(*(weigh(F.col(r) == v, p).alias(f"{r} {v} {side}")
                              for r in RULES for v in (-1, 0, 1) for side, p in sides.items())).first()
        first = next(iter(RULES))
        total = {side: sum(sums[f"{first} {v} {side}"] for v in (-1, 0, 1)) for side in sides}
        prior = (total["good"] + 1) / (total["good"] + total["bad"] + 2)
        rates = {r: {v: tuple((sums[f"{r} {v} {side}"] + 1) / (total[side] + 3) for side in sides) for v in (-1, 0, 1)} for r in RULES}
        good = posterior(prior, rates)
    return prior, rates


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measures, votes, posterior quality and verdict in place of the text column."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    measured = measure(docs, text).withColumns({f"{r}_vote": vote(r) for r in RULES}).checkpoint()
    patterns = measured.groupBy(*(F.col(f"{r}_vote").alias(r) for r in RULES)).agg(F.count("*").alias("n")).checkpoint()
    prior, rates = estimate(patterns)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    votes = {f"{r}_vote": rates[r] for r in RULES}
    return measured.withColumns({"base_failed": failed, "quality": posterior(prior, votes)}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the quality rules on every document."""
    judged = judge(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"]
    return judged.select(*first, *(f"{r}_vote" for r in RULES))
