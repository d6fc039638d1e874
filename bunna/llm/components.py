"""Connected components of a link table, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its least node.

    Alternates two steps until nothing moves: each node hangs its larger neighbours,
    then its smaller ones, on the least node it knows.  Components become stars in a
    few rounds, whatever their size or shape.
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    state = None
    while state != (state := links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("root").alias("v"))
        links = larger.where("u != v").distinct()
        least = links.groupBy("u").agg(F.min("v").alias("root"))
        smaller = links.join(least, "u")
        links = (smaller.select(F.col("v").alias("u"), F.col("root").alias("v"))
                 .unionByName(least.select("u", F.col("root").alias("v"))).where("u != v").distinct().checkpoint())
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
