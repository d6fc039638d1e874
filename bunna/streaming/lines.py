"""Streaming checks on report lines: late lines and daily volume under a watermark.

A line is late when its trade date is more than ``LATE_DAYS`` behind the newest
trade date among lines that arrived strictly before it (arrival = ingested_at;
lines with equal ingested_at arrive together).  That is the rule a watermark of
``LATE_DAYS`` on trade date applies, evaluated exactly per line.

Per batch, only one row per distinct ingested_at value is ordered (the newest
trade date of each arrival time), so the running maximum never sorts the lines
themselves; the lines then join their arrival time's maximum.  The maximum before
the batch comes from the per-batch maxima of earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bunna.operators.cleaning import TYPED_COLUMNS, parse_lines, usable_lines
from bunna.session import ensure_checkpoint_dir, path_exists
from bunna.streaming.common import (
    REPORT_LINE_SCHEMA,
    file_stream,
    read_batches,
    run_to_completion,
    write_batch,
)

#: Watermark delay on trade date, in days.
LATE_DAYS = 14

LATE_COLUMNS = ["source_file", "source_row", "symbol", "trade_date", "ingested_at", "max_seen", "lag_days"]


def _max_before(spark: SparkSession, state_dir: str, batch_id: int):
    if not path_exists(spark, state_dir):
        return None
    return (
        spark.read.parquet(state_dir)
        .filter(F.col("batch_id") < batch_id)
        .agg(F.max("max_trade_date"))
        .first()[0]
    )


def flag_late(lines: DataFrame, max_before) -> DataFrame:
    """Add ``max_seen`` and ``lag_days`` to typed lines of one batch."""
    per_time = lines.groupBy("ingested_at").agg(F.max("trade_date").alias("_newest"))
    earlier = Window.orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.max("_newest").over(earlier)
    if max_before is not None:
        seen = F.greatest(seen, F.lit(max_before))
    per_time = per_time.withColumn("max_seen", seen).select("ingested_at", "max_seen")
    j = lines.join(per_time, "ingested_at")
    return j.withColumn("lag_days", F.datediff("max_seen", "trade_date").cast("int"))


class LineChecks:
    """Late-line flags and de-duplicated daily volume of streamed report lines."""

    def __init__(self, spark: SparkSession, warehouses: DataFrame, root: str):
        self.spark = spark
        self.warehouses = warehouses
        self.root = root.rstrip("/")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        typed = usable_lines(parse_lines(batch, self.warehouses)).select(*TYPED_COLUMNS, "ingested_at")
        typed = typed.checkpoint()
        state_dir = f"{self.root}/max_trade_date"
        flagged = flag_late(typed, _max_before(spark, state_dir, batch_id))
        late = F.col("lag_days") > LATE_DAYS
        write_batch(flagged.filter(late).select(*LATE_COLUMNS), f"{self.root}/late_lines", batch_id)
        kept = flagged.filter(~late | F.col("lag_days").isNull())
        # First arrival of each (source_file, source_row) among the kept lines.  Copies
        # that arrive together (a file loaded twice) are told apart by their values,
        # smallest first and a missing volume last, so the choice never depends on partitioning.
        key = ["source_file", "source_row"]
        first = kept.groupBy(*key).agg(
            F.min(F.struct("ingested_at", "symbol", "trade_date", F.isnull("volume_ton").alias("no_volume"), "volume_ton")).alias("l")
        )
        seen_dir = f"{self.root}/seen_keys"
        if path_exists(spark, seen_dir):
            earlier = spark.read.parquet(seen_dir).filter(F.col("batch_id") < batch_id).select(*key)
            first = first.join(earlier, key, "left_anti")
        first = first.checkpoint()
        write_batch(first.select(*key), seen_dir, batch_id)
        daily = first.groupBy(F.col("l.symbol").alias("symbol"), F.col("l.trade_date").alias("trade_date")).agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.coalesce(F.sum("l.volume_ton"), F.lit(0.0)).alias("volume_ton_sum"),
        )
        write_batch(daily, f"{self.root}/daily_parts", batch_id)
        batch_max = typed.agg(F.max("trade_date").alias("max_trade_date"))
        write_batch(batch_max, state_dir, batch_id)

    def run(self, source_dir: str, files_per_batch: int = 1) -> None:
        ensure_checkpoint_dir(self.spark)
        stream = file_stream(self.spark, source_dir, REPORT_LINE_SCHEMA, files_per_batch)
        run_to_completion(stream, self.handle, f"{self.root}/_checkpoint")

    def late_lines(self) -> DataFrame:
        path = f"{self.root}/late_lines"
        return read_batches(self.spark, path, LATE_SCHEMA).select(*LATE_COLUMNS)

    def daily_volume(self, emitted_only: bool = False) -> DataFrame:
        """Daily volume per symbol; with ``emitted_only``, only days the watermark has passed."""
        parts = read_batches(self.spark, f"{self.root}/daily_parts", DAILY_SCHEMA)
        out = parts.groupBy("symbol", "trade_date").agg(
            F.sum("n_lines").cast("bigint").alias("n_lines"),
            F.sum("volume_ton_sum").alias("volume_ton_sum"),
        )
        if emitted_only:
            newest = self.spark.read.parquet(f"{self.root}/max_trade_date").agg(
                F.max("max_trade_date")
            ).first()[0]
            if newest is None:
                return out.limit(0)
            out = out.filter(F.col("trade_date") < F.date_sub(F.lit(newest), LATE_DAYS))
        return out


LATE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("max_seen", T.DateType()),
        T.StructField("lag_days", T.IntegerType()),
    ]
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("volume_ton_sum", T.DoubleType()),
    ]
)


def stream_line_checks(
    spark: SparkSession, source_dir: str, warehouses: DataFrame, root: str, files_per_batch: int = 1
) -> LineChecks:
    job = LineChecks(spark, warehouses, root)
    job.run(source_dir, files_per_batch)
    return job
