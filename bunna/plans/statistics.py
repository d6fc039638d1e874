"""Gold statistics jobs over silver: by symbol, calendar period, warehouse and volume band.

Every job reads the report lines, builds silver and aggregates it with built-in
aggregates.  Groups are keyed by low-cardinality dimensions or by symbol, and the
aggregates combine map-side, so a hot symbol or weekday never concentrates raw
rows in one task.  Exact percentiles keep a value -> count map per group; the
``approx_*`` jobs use Spark's quantile sketch where that is too costly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bunna.functions.calendar import day_name
from bunna.operators.aggregates import (
    GOLD_KEYS,
    GOLD_MEASURES,
    GOLD_SCHEMA,
    GOLD_SETS,
    aggregate_measures,
    exact_percentiles,
    gold_by_sets,
    weighted_mean,
    x_volume_sum,
    zero_sum,
)
from bunna.plans.cleaning import SILVER_CTE_SQL
from bunna.plans.common import silver
from bunna.session import store_for
from bunna.sources import tables

#: Zone of the largest double, where an open-ended volume band ends.
LAST_ZONE = 1025
#: Accuracy of the approximate percentile sketch: rank error at most n / 1000,
#: a tenth of the 1% tolerance such reports allow, with small sketches per group.
APPROX_ACCURACY = 1_000


def weighted_close(silver_df: DataFrame, keys: list[str]) -> DataFrame:
    """Volume-weighted closing price and its parts per group of ``keys``."""
    agg = silver_df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"),
        zero_sum(F.col("volume_ton")).alias("volume_ton_sum"),
        x_volume_sum("closing_price").alias("closing_price_x_volume_sum"),
    )
    return agg.withColumn(
        "weighted_mean_closing_price",
        weighted_mean(F.col("closing_price_x_volume_sum"), F.col("volume_ton_sum")),
    )


def weighted_close_by_symbol_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted closing price of each symbol in each calendar year."""
    s = silver(spark, data_dir).withColumn("year", F.year("trade_date"))
    return weighted_close(s, ["symbol", "year"]).select(
        "symbol",
        "year",
        "n_days",
        "volume_ton_sum",
        "closing_price_x_volume_sum",
        "weighted_mean_closing_price",
    )


def symbol_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive price and volume statistics per symbol over its whole history."""
    measures = [
        ("opening_price_count", "count", "opening_price"),
        ("closing_price_min", "min", "closing_price"),
        ("closing_price_max", "max", "closing_price"),
        ("closing_price_std", "std", "closing_price"),
        ("change_mean", "mean", "change"),
        ("change_std", "std", "change"),
        ("volume_ton_mean", "mean", "volume_ton"),
        ("volume_ton_sum", "sum", "volume_ton"),
        ("spread_max", "max", "spread"),
    ]
    return aggregate_measures(silver(spark, data_dir), ["symbol"], measures)


def closing_price_percentiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact closing-price and volume percentiles 25, 50, 100 per calendar month, all years."""
    s = silver(spark, data_dir).withColumn("month", F.month("trade_date"))
    ps = [0.25, 0.5, 1.0]
    agg = s.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        exact_percentiles("closing_price", ps).alias("cp"),
        exact_percentiles("volume_ton", ps).alias("vp"),
    )
    return agg.select(
        "month",
        "n_rows",
        *[F.col("cp")[i].alias(f"closing_price_percentile_{p}") for i, p in enumerate((25, 50, 100))],
        *[F.col("vp")[i].alias(f"volume_ton_percentile_{p}") for i, p in enumerate((25, 50, 100))],
    )


def volume_by_warehouse_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded volume and volume-weighted prices per warehouse name and year."""
    s = (
        silver(spark, data_dir)
        .filter(F.col("warehouse_name").isNotNull())
        .withColumn("year", F.year("trade_date"))
    )
    agg = s.groupBy("warehouse_name", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        zero_sum(F.col("volume_ton")).alias("volume_ton_sum"),
        F.avg("volume_ton").alias("volume_ton_mean"),
        x_volume_sum("closing_price").alias("_xc"),
        x_volume_sum("spread").alias("_xs"),
    )
    return agg.select(
        "warehouse_name",
        "year",
        "n_rows",
        "volume_ton_sum",
        "volume_ton_mean",
        weighted_mean(F.col("_xc"), F.col("volume_ton_sum")).alias("weighted_mean_closing_price"),
        weighted_mean(F.col("_xs"), F.col("volume_ton_sum")).alias("weighted_mean_spread"),
    )


def _volume_zone(volume: Column) -> Column:
    """Zone of a volume: 0 below one ton, then one zone for each doubling."""
    return F.when(volume < 1, 0).otherwise(1 + F.floor(F.log2(volume))).cast("int")


def assign_volume_band(silver_df: DataFrame, bands: DataFrame) -> DataFrame:
    """Attach the band with lower_ton <= volume_ton < upper_ton (null upper = open).

    Rows and bands meet in zones that double in width, so a band lies in few zones
    however wide it is, and the join is an ordinary equi-join for any number of bands.
    """
    last = F.when(F.col("upper_ton").isNull(), LAST_ZONE).otherwise(_volume_zone(F.col("upper_ton")))
    zones = F.sequence(_volume_zone(F.col("lower_ton")), F.greatest(last, _volume_zone(F.col("lower_ton"))))
    b = bands.select("band", "lower_ton", "upper_ton", F.explode(zones).alias("_zone"))
    cond = (F.col("volume_ton") >= F.col("lower_ton")) & (
        F.col("upper_ton").isNull() | (F.col("volume_ton") < F.col("upper_ton"))
    )
    v = silver_df.filter(F.col("volume_ton").isNotNull()).withColumn("_zone", _volume_zone(F.col("volume_ton")))
    return v.join(b, "_zone").filter(cond).drop("_zone")


def gold_by_volume_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold price statistics per traded-volume band of the volume_bands table."""
    banded = assign_volume_band(silver(spark, data_dir), tables.volume_bands(spark, data_dir))
    agg = banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("closing_price").alias("closing_price_min"),
        F.max("closing_price").alias("closing_price_max"),
        F.stddev_samp("closing_price").alias("closing_price_std"),
        F.percentile(F.col("closing_price"), F.lit(0.5)).alias("closing_price_percentile_50"),
        zero_sum(F.col("volume_ton")).alias("volume_ton_sum"),
        x_volume_sum("closing_price").alias("_xc"),
    )
    return agg.select(
        "band",
        "n_rows",
        "closing_price_min",
        "closing_price_max",
        "closing_price_std",
        "closing_price_percentile_50",
        "volume_ton_sum",
        weighted_mean(F.col("_xc"), F.col("volume_ton_sum")).alias("weighted_mean_closing_price"),
    )


def day_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price change and volume profile by weekday name, pooled over symbols and years."""
    s = silver(spark, data_dir).withColumn("day_of_week", day_name(F.col("trade_date")))
    agg = s.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("change").alias("change_mean"),
        F.avg("volume_ton").alias("volume_ton_mean"),
        F.percentile(F.col("volume_ton"), F.lit(0.5)).alias("volume_ton_percentile_50"),
        x_volume_sum("change").alias("_xc"),
        zero_sum(F.col("volume_ton")).alias("_vs"),
    )
    return agg.select(
        "day_of_week",
        "n_rows",
        "change_mean",
        "volume_ton_mean",
        "volume_ton_percentile_50",
        weighted_mean(F.col("_xc"), F.col("_vs")).alias("weighted_mean_change"),
    )


def _approx(c: str) -> F.Column:
    return F.percentile_approx(F.col(c), [0.25, 0.5, 1.0], APPROX_ACCURACY)


def approx_gold_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate closing-price quartile, median and maximum per symbol and year."""
    s = (
        silver(spark, data_dir)
        .filter(F.col("closing_price").isNotNull())
        .withColumn("year", F.year("trade_date"))
    )
    agg = s.groupBy("symbol", "year").agg(
        F.count(F.lit(1)).alias("n_values"), _approx("closing_price").alias("p")
    )
    return agg.select(
        "symbol",
        "year",
        "n_values",
        F.col("p")[0].alias("closing_price_p25"),
        F.col("p")[1].alias("closing_price_p50"),
        F.col("p")[2].alias("closing_price_p100"),
    )


def approx_day_of_week_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate closing-price and volume percentiles per weekday, with a sketch per group."""
    s = silver(spark, data_dir).withColumn("day_of_week", day_name(F.col("trade_date")))
    agg = s.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _approx("closing_price").alias("c"),
        _approx("volume_ton").alias("v"),
    )
    return agg.select(
        "day_of_week",
        "n_rows",
        *[F.col("c")[i].alias(f"closing_price_p{p}") for i, p in enumerate((25, 50, 100))],
        *[F.col("v")[i].alias(f"volume_ton_p{p}") for i, p in enumerate((25, 50, 100))],
    )


def top_symbols_by_volume_per_year(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """The ``top_n`` symbols by traded volume in each year, with their weighted close.

    The rank filter lets Spark insert a partial per-year top-k before the shuffle,
    so only ``top_n`` rows per year and task cross the network.
    """
    s = silver(spark, data_dir).withColumn("year", F.year("trade_date"))
    per = weighted_close(s, ["year", "symbol"])
    w = Window.partitionBy("year").orderBy(F.col("volume_ton_sum").desc(), F.col("symbol").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n)
    return ranked.select(
        "year", "rank", "symbol", "volume_ton_sum", "weighted_mean_closing_price"
    )


def warehouse_volume_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each warehouse's share of the year's traded volume."""
    s = (
        silver(spark, data_dir)
        .filter(F.col("warehouse_name").isNotNull() & F.col("volume_ton").isNotNull())
        .withColumn("year", F.year("trade_date"))
    )
    per = s.groupBy("year", "warehouse_name").agg(F.sum("volume_ton").alias("volume_ton_sum"))
    totals = per.groupBy("year").agg(F.sum("volume_ton_sum").alias("_total"))
    return per.join(totals, "year").select(
        "year",
        "warehouse_name",
        "volume_ton_sum",
        F.when(F.col("_total") != 0.0, F.col("volume_ton_sum") / F.col("_total")).alias("share"),
    )


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One market line per trading day: symbols, volume, advancing, declining, unchanged."""
    s = silver(spark, data_dir)
    return s.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        zero_sum(F.col("volume_ton")).alias("volume_ton_sum"),
        F.count(F.when(F.col("change") > 0, 1)).alias("advancing"),
        F.count(F.when(F.col("change") < 0, 1)).alias("declining"),
        F.count(F.when(F.col("change") == 0, 1)).alias("unchanged"),
        F.avg("percentage_change").alias("mean_percentage_change"),
    )


def symbol_year_vwap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change of each symbol's volume-weighted closing price."""
    per = weighted_close_by_symbol_year(spark, data_dir).select(
        "symbol", "year", F.col("weighted_mean_closing_price").alias("vwap")
    )
    w = Window.partitionBy("symbol").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("vwap").over(w))
    out = per.withColumn("prev_vwap", prev)
    return out.select(
        "symbol",
        "year",
        "vwap",
        "prev_vwap",
        F.when(F.col("prev_vwap") != 0.0, F.col("vwap") / F.col("prev_vwap") - 1.0).alias(
            "yoy_change"
        ),
    )


def gold_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 43 gold statistics for all nine dimension sets, labelled by set."""
    return gold_by_sets(silver(spark, data_dir))


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """A written gold table; its set names are read as text, and a table without groups has no rows."""
    return spark.read.schema(GOLD_SCHEMA).parquet(path)


def build_gold(spark: SparkSession, data_dir: str, out_dir: str | None = None, silver_df: DataFrame | None = None) -> DataFrame:
    """Write gold with one output folder per dimension set, and return it.

    ``silver_df`` may pass stored silver; else it is built from the report lines.

    The table is partitioned by ``dimension_set`` so each set is its own output
    named by the set, and readers of one set prune the rest.
    """
    out_dir = out_dir or f"{store_for(spark, data_dir)}/gold"
    gold_by_sets(silver(spark, data_dir) if silver_df is None else silver_df).write.mode("overwrite").partitionBy("dimension_set").parquet(out_dir)
    return read_gold(spark, out_dir)


def gold_dimension_set(
    spark: SparkSession, data_dir: str, dimension_set: str = "symbol_year", gold_dir: str | None = None
) -> DataFrame:
    """One dimension set of the written gold table, the way reports consume gold.

    Only that set's partition is read.  ``gold_dir`` names a gold table written
    earlier; without it gold is first written for the present report lines.
    """
    if gold_dir is None:
        gold_dir = f"{store_for(spark, data_dir)}/gold"
        build_gold(spark, data_dir, gold_dir)
    return read_gold(spark, gold_dir).filter(F.col("dimension_set") == dimension_set)


def weekly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, highest, lowest and closing price and the volume of each symbol and week.

    Weeks start on Monday.  The first and last day that have an opening or closing price set it.
    """
    s = silver(spark, data_dir).withColumn("week_start", F.to_date(F.date_trunc("week", "trade_date")))
    priced = lambda c: F.when(F.col(c).isNotNull(), F.col("trade_date"))
    return s.groupBy("symbol", "week_start").agg(
        F.min_by("opening_price", priced("opening_price")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("closing_price", priced("closing_price")).alias("close"),
        zero_sum(F.col("volume_ton")).alias("volume_ton_sum"),
        F.count(F.lit(1)).alias("n_days"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named like the input tables)
# ---------------------------------------------------------------------------

_WEIGHTED_CLOSE_SQL = """
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS n_days,
       COALESCE(sum(volume_ton), 0.0) AS volume_ton_sum,
       COALESCE(sum(closing_price * volume_ton), 0.0) AS closing_price_x_volume_sum,
       CASE WHEN COALESCE(sum(volume_ton), 0.0) <> 0
            THEN COALESCE(sum(closing_price * volume_ton), 0.0) / sum(volume_ton) END
         AS weighted_mean_closing_price
FROM silver GROUP BY symbol, year(trade_date)
"""

WEIGHTED_CLOSE_BY_SYMBOL_YEAR_SQL = SILVER_CTE_SQL + _WEIGHTED_CLOSE_SQL

SYMBOL_PRICE_SUMMARY_SQL = SILVER_CTE_SQL + """
SELECT symbol, count(opening_price) AS opening_price_count,
       min(closing_price) AS closing_price_min, max(closing_price) AS closing_price_max,
       stddev_samp(closing_price) AS closing_price_std, avg(change) AS change_mean,
       stddev_samp(change) AS change_std, avg(volume_ton) AS volume_ton_mean,
       COALESCE(sum(volume_ton), 0.0) AS volume_ton_sum, max(spread) AS spread_max
FROM silver GROUP BY symbol
"""

CLOSING_PRICE_PERCENTILES_BY_MONTH_SQL = SILVER_CTE_SQL + """
SELECT CAST(month(trade_date) AS INTEGER) AS month, count(*) AS n_rows,
       quantile_cont(closing_price, 0.25) AS closing_price_percentile_25,
       quantile_cont(closing_price, 0.5) AS closing_price_percentile_50,
       max(closing_price) AS closing_price_percentile_100,
       quantile_cont(volume_ton, 0.25) AS volume_ton_percentile_25,
       quantile_cont(volume_ton, 0.5) AS volume_ton_percentile_50,
       max(volume_ton) AS volume_ton_percentile_100
FROM silver GROUP BY month(trade_date)
"""

VOLUME_BY_WAREHOUSE_YEAR_SQL = SILVER_CTE_SQL + """
SELECT warehouse_name, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS n_rows,
       COALESCE(sum(volume_ton), 0.0) AS volume_ton_sum, avg(volume_ton) AS volume_ton_mean,
       CASE WHEN COALESCE(sum(volume_ton), 0.0) <> 0
            THEN COALESCE(sum(closing_price * volume_ton), 0.0) / sum(volume_ton) END
         AS weighted_mean_closing_price,
       CASE WHEN COALESCE(sum(volume_ton), 0.0) <> 0
            THEN COALESCE(sum(spread * volume_ton), 0.0) / sum(volume_ton) END AS weighted_mean_spread
FROM silver WHERE warehouse_name IS NOT NULL
GROUP BY warehouse_name, year(trade_date)
"""

GOLD_BY_VOLUME_BAND_SQL = SILVER_CTE_SQL + """
SELECT b.band, count(*) AS n_rows, min(s.closing_price) AS closing_price_min,
       max(s.closing_price) AS closing_price_max, stddev_samp(s.closing_price) AS closing_price_std,
       quantile_cont(s.closing_price, 0.5) AS closing_price_percentile_50,
       COALESCE(sum(s.volume_ton), 0.0) AS volume_ton_sum,
       CASE WHEN COALESCE(sum(s.volume_ton), 0.0) <> 0
            THEN COALESCE(sum(s.closing_price * s.volume_ton), 0.0) / sum(s.volume_ton) END
         AS weighted_mean_closing_price
FROM silver s JOIN volume_bands b
  ON s.volume_ton >= b.lower_ton AND (b.upper_ton IS NULL OR s.volume_ton < b.upper_ton)
GROUP BY b.band
"""

DAY_OF_WEEK_PROFILE_SQL = SILVER_CTE_SQL + """
SELECT dayname(trade_date) AS day_of_week, count(*) AS n_rows, avg(change) AS change_mean,
       avg(volume_ton) AS volume_ton_mean, quantile_cont(volume_ton, 0.5) AS volume_ton_percentile_50,
       CASE WHEN COALESCE(sum(volume_ton), 0.0) <> 0
            THEN COALESCE(sum(change * volume_ton), 0.0) / sum(volume_ton) END AS weighted_mean_change
FROM silver GROUP BY dayname(trade_date)
"""

TOP_SYMBOLS_BY_VOLUME_PER_YEAR_SQL = SILVER_CTE_SQL + """
, per AS (""" + _WEIGHTED_CLOSE_SQL + """)
SELECT year, rank, symbol, volume_ton_sum, weighted_mean_closing_price FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY volume_ton_sum DESC, symbol ASC) AS INTEGER) AS rank
  FROM per) WHERE rank <= 10
"""

WAREHOUSE_VOLUME_SHARE_BY_YEAR_SQL = SILVER_CTE_SQL + """
, per AS (
  SELECT CAST(year(trade_date) AS INTEGER) AS year, warehouse_name, sum(volume_ton) AS volume_ton_sum
  FROM silver WHERE warehouse_name IS NOT NULL AND volume_ton IS NOT NULL
  GROUP BY year(trade_date), warehouse_name)
SELECT year, warehouse_name, volume_ton_sum,
       CASE WHEN sum(volume_ton_sum) OVER (PARTITION BY year) <> 0
            THEN volume_ton_sum / sum(volume_ton_sum) OVER (PARTITION BY year) END AS share
FROM per
"""

DAILY_MARKET_SUMMARY_SQL = SILVER_CTE_SQL + """
SELECT trade_date, count(*) AS n_symbols, COALESCE(sum(volume_ton), 0.0) AS volume_ton_sum,
       count(*) FILTER (WHERE change > 0) AS advancing,
       count(*) FILTER (WHERE change < 0) AS declining,
       count(*) FILTER (WHERE change = 0) AS unchanged,
       avg(percentage_change) AS mean_percentage_change
FROM silver GROUP BY trade_date
"""

SYMBOL_YEAR_VWAP_TREND_SQL = SILVER_CTE_SQL + """
, per AS (""" + _WEIGHTED_CLOSE_SQL + """)
SELECT a.symbol, a.year, a.weighted_mean_closing_price AS vwap,
       b.weighted_mean_closing_price AS prev_vwap,
       CASE WHEN b.weighted_mean_closing_price <> 0
            THEN a.weighted_mean_closing_price / b.weighted_mean_closing_price - 1 END AS yoy_change
FROM per a LEFT JOIN per b ON a.symbol = b.symbol AND b.year = a.year - 1
"""


def _gold_set_sql(keys: list[str]) -> str:
    exprs = {
        "day": "CAST(day(trade_date) AS INTEGER)",
        "month": "CAST(month(trade_date) AS INTEGER)",
        "year": "CAST(year(trade_date) AS INTEGER)",
        "day_of_week": "dayname(trade_date)",
        "symbol": "symbol",
        "warehouse_name": "warehouse_name",
        "production_year": "production_year",
    }
    types = {"day_of_week": "VARCHAR", "symbol": "VARCHAR", "warehouse_name": "VARCHAR"}
    cols = [
        f"{exprs[k]} AS {k}" if k in keys else f"CAST(NULL AS {types.get(k, 'INTEGER')}) AS {k}"
        for k in GOLD_KEYS
    ]
    stats = []
    for name, kind, src in GOLD_MEASURES:
        if kind == "count":
            stats.append(f"count({src}) AS {name}")
        elif kind in ("min", "max"):
            stats.append(f"{kind}({src}) AS {name}")
        elif kind == "std":
            stats.append(f"stddev_samp({src}) AS {name}")
        elif kind == "mean":
            stats.append(f"avg({src}) AS {name}")
        elif kind == "sum":
            stats.append(f"COALESCE(sum({src}), 0.0) AS {name}")
        elif kind == "xvol":
            stats.append(f"COALESCE(sum({src} * volume_ton), 0.0) AS {name}")
        elif kind == "wmean":
            stats.append(
                f"CASE WHEN COALESCE(sum(volume_ton), 0.0) <> 0 "
                f"THEN COALESCE(sum({src} * volume_ton), 0.0) / sum(volume_ton) END AS {name}"
            )
        elif kind == "p100":
            stats.append(f"max({src}) AS {name}")
        else:
            p = {"p25": 0.25, "p50": 0.5}[kind]
            stats.append(f"quantile_cont({src}, {p}) AS {name}")
    where = " AND ".join(f"{exprs[k]} IS NOT NULL" for k in keys)
    group = ", ".join(exprs[k] for k in keys)
    label = "_".join(keys)
    return (
        f"SELECT '{label}' AS dimension_set, {', '.join(cols)}, {', '.join(stats)} "
        f"FROM silver WHERE {where} GROUP BY {group}"
    )


BUILD_GOLD_SQL = SILVER_CTE_SQL + "\nUNION ALL\n".join(_gold_set_sql(s) for s in GOLD_SETS)

WEEKLY_PRICE_BARS_SQL = f"""
{SILVER_CTE_SQL}
SELECT symbol, CAST(date_trunc('week', trade_date) AS DATE) AS week_start,
       arg_min(opening_price, trade_date) FILTER (WHERE opening_price IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(closing_price, trade_date) FILTER (WHERE closing_price IS NOT NULL) AS close,
       COALESCE(sum(volume_ton), 0.0) AS volume_ton_sum, count(*) AS n_days
FROM silver GROUP BY ALL
"""
