"""Odd cells and empty tables, made up for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bunna.functions.parsing import parse_number, parse_percent, parse_trade_date, parse_whole_number
from bunna.streaming.lines import LineChecks


def test_cells_with_rare_white_space_do_not_stop_a_job(spark):
    cells = ["12\u2028", "12\u2003", "\u00a01,234.5 ", "1 2\t3", "12\n", "12x", "-", "", None, "1e5", "\u0661\u0662"]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string").select(
        "i", parse_number("c").alias("n"), parse_whole_number("c").alias("w"), parse_percent("c").alias("p"), parse_trade_date("c").alias("d"))
    found = {r.i: r for r in rows.collect()}
    assert [found[i].n for i in range(len(cells))] == [12.0, 12.0, 1234.5, 123.0, 12.0, None, None, None, None, None, None]
    years = spark.createDataFrame([("2016\u0085",), ("2016",), ("2016.0",)], "c string")
    assert [r.w for r in years.select(parse_whole_number("c").alias("w")).collect()] == [None, 2016, 2016]
    dates = spark.createDataFrame([("3/4/2018\n",), ("3/4/2018",)], "c string")
    assert [r.d for r in dates.select(parse_trade_date("c").alias("d")).collect()] == [None, dt.date(2018, 3, 4)]


def test_a_volume_counts_before_a_missing_one(spark, tiny, tmp_path):
    """Two copies of one line, of which one lost its volume."""
    line = spark.read.parquet(f"{tiny}/report_lines.parquet").where("volume_ton is not null and trade_date != 'Total'").limit(1)
    copies = line.withColumn("volume_ton", F.lit("7.25")).unionByName(line.withColumn("volume_ton", F.lit(None).cast("string")))
    checks = LineChecks(spark, spark.read.parquet(f"{tiny}/warehouses.parquet"), f"{tmp_path}/lines")
    checks.handle(copies, 0)
    assert [(r.n_lines, r.volume_ton_sum) for r in checks.daily_volume().collect()] == [(1, 7.25)]
