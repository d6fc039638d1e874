"""What each of several filters removes under every order of applying them.

A document is reduced to its mask: the set of filters that it fails.  Spark counts the
documents of each mask; the orders are then replayed on these few counts.  The orders
that begin with the same filters are neighbours in lexicographic order, so the step at
which a mask falls covers whole intervals of ranks.  Adding its count at the start of an
interval and taking it off at the end, then summing along the ranks, gives every order.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bunna.session import ensure_checkpoint_dir
from bunna.sources.tables import read_table

#: Space and the characters tab to carriage return separate words.
BETWEEN_WORDS = r"[ \t-\r]+"


def removal_intervals(filters: str) -> list[tuple[int, int, int, int]]:
    """(mask, step, first rank, rank after the last) of all orders in which a mask falls at a step.

    Bit i of a mask is filter i; ranks number the orders of ``filters`` lexicographically.
    """
    size = len(filters)
    out = []
    for step in range(1, size + 1):
        width = factorial(size - step)
        for place, head in enumerate(permutations(range(size), step)):
            spared = sum(1 << i for i in head[:-1])
            for mask in range(1, 1 << size):
                if mask >> head[-1] & 1 and not mask & spared:
                    out.append((mask, step, place * width, (place + 1) * width))
    return out


def audit_orders(masks: DataFrame, filters: str, counts: list[str]) -> DataFrame:
    """For each part, order and step: what the filter of that step removes there, for every column of ``counts``.

    ``masks`` has ``part``, ``mask`` and the counts, in few rows for each part; repeated
    rows add up.  The columns of the result are part, filter_order, step, filter, all_<count>, fails_<count>,
    only_<count> and removed_<count>: all documents, those that fail the filter, those
    that fail no other, and those that fall at this step.
    """
    spark = masks.sparkSession
    ensure_checkpoint_dir(spark)
    size, orders = len(filters), factorial(len(filters))
    totals = masks.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in counts)).checkpoint()

    edges = [(mask, step, rank, sign) for mask, step, first, end in removal_intervals(filters) for rank, sign in ((first, 1), (end, -1))]
    edges = spark.createDataFrame(edges, "mask int, step int, rank int, sign int")
    changes = totals.join(edges, "mask").groupBy("part", "step", "rank").agg(*(F.sum(F.col(c) * F.col("sign")).alias(c) for c in counts))
    steps = [(rank, "".join(order), step, order[step - 1])
             for rank, order in enumerate(permutations(sorted(filters))) for step in range(1, size + 1)]
    steps = spark.createDataFrame(steps, "rank int, filter_order string, step int, filter string")
    grid = (totals.select("part").distinct().withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(orders - 1))))
            .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(size)))))
    along = Window.partitionBy("part", "step").orderBy("rank")
    removed = grid.join(changes, ["part", "step", "rank"], "left").select(
        "part", "rank", "step", *(F.coalesce(F.sum(c).over(along), F.lit(0)).alias(f"removed_{c}") for c in counts))

    bits = F.explode(F.array(*(F.struct(F.lit(f).alias("filter"), F.lit(1 << i).alias("bit")) for i, f in enumerate(sorted(filters)))))
    fails, only = F.col("mask").bitwiseAND(F.col("f.bit")) != 0, F.col("mask") == F.col("f.bit")
    each = totals.withColumn("f", bits).groupBy("part", "f.filter").agg(*(
        F.sum(F.when(rows, F.col(c)).otherwise(0)).alias(f"{name}_{c}")
        for name, rows in (("all", F.lit(True)), ("fails", fails), ("only", only)) for c in counts))
    return removed.join(steps, ["rank", "step"]).drop("rank").join(each, ["part", "filter"])


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at it alone; a null text is empty.

    A: under 100 words.  B: under 80 different words in 100.  C: more than 10 of 100
    characters are A-Z.  D: has one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, BETWEEN_WORDS), lambda w: w != "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def document_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask`` and the counts docs, good and toxic of the documents with their labels.

    The part is the language, empty where it is null.  Bits 0 to 3 are the filters of
    ``text_failures``; bit 4, filter E, is set where the same text has a smaller doc_id.  Rows without an id rank
    last, and rows that repeat the smallest id are all originals.  Labels without an id count for no document; of
    repeated labels the larger counts.
    """
    failures = text_failures(F.col("text"))
    mask = sum((F.when(failures[f], 1 << i).otherwise(0) for i, f in enumerate("ABCD")), F.lit(0))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), mask.alias("mask"),
                       F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = rows.join(marks, "doc_id", "left")
    # Copies of one text meet only as one small row for each kind of document and task.
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")).alias("first"))
    first = first.select("digest", F.col("first.doc_id").alias("doc_id"), F.lit(True).alias("original"))
    same = rows["doc_id"].eqNullSafe(first["doc_id"]) & (rows["digest"] == first["digest"])
    rows = rows.join(first, same, "left").select(
        "part", (rows["mask"] + F.when(F.col("original"), 0).otherwise(16)).alias("mask"), "quality", "toxic")
    is_one = lambda c: F.count_if(F.coalesce(F.col(c) == 1, F.lit(False)))
    return rows.groupBy("part", "mask").agg(F.count("*").alias("docs"), is_one("quality").alias("good"), is_one("toxic").alias("toxic"))


def audit_document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each language, at each step of all 120 orders.

    ``redundant`` are documents that fail the step's filter but fell before, ``unique_fails``
    those that fail no other filter.  ``good_lost`` and ``toxic_lost`` are removed documents
    with that label.  ``shapley`` adds up what the filter removes over all orders.
    """
    masks = document_masks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    steps = audit_orders(masks, "ABCDE", ["docs", "good", "toxic"])
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    removed = F.col("removed_docs")
    return steps.select(
        "part", "filter_order", "step",
        (F.col("all_docs") - F.sum(removed).over(so_far)).alias("kept"),
        removed.alias("removed"),
        (F.col("fails_docs") - removed).alias("redundant"),
        F.col("only_docs").alias("unique_fails"),
        F.col("removed_good").alias("good_lost"),
        F.col("removed_toxic").alias("toxic_lost"),
        F.sum(removed).over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
