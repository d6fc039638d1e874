"""As-of join: for each row, the latest row of another table on or before its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, key: str, left_day: str, right_day: str, name: str = "matched") -> DataFrame:
    """``left`` with a struct ``name``: the row of ``right`` with the same key and the latest day up to its own.

    The struct is null without a match; a null key or day matches nothing.  ``right`` has one
    row for each key and day.  The days asked for are looked up once each, in one pass over
    both tables' days in order, so a key that is asked for often is no larger than its calendar.
    """
    asked = left.select(F.col(key).alias("_key"), F.col(left_day).alias("_day")).where("_key is not null and _day is not null").distinct()
    rows = right.select(F.col(key).alias("_key"), F.col(right_day).alias("_day"), F.struct("*").alias(name)).where("_key is not null and _day is not null")
    both = rows.withColumn("_asks", F.lit(0)).unionByName(asked.withColumn("_asks", F.lit(1)), allowMissingColumns=True)
    upto = Window.partitionBy("_key").orderBy("_day", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn(name, F.last(name, ignorenulls=True).over(upto)).where("_asks = 1").drop("_asks")
    return left.join(found, (left[key] == found["_key"]) & (left[left_day] == found["_day"]), "left").drop("_key", "_day")
