"""Feature store jobs: the daily spine, its component features and the feature store.

The component jobs run over all silver dates; the feature store first restricts
silver to its history range, computes, and then trims the warm-up days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bunna.operators.timeseries import (
    FEATURE_NAMES,
    all_features_present,
    asof_columns,
    calendar_columns,
    daily_spine_frame,
    expand_to_spine,
    feature_frame,
    spine_input,
    trailing_features,
)
from bunna.plans.cleaning import SILVER_CTE_SQL
from bunna.plans.common import silver
from bunna.session import path_exists, remove_own_folder, run_folder, store_for
from bunna.sources import tables

#: Silver history that may reach a feature: start <= trade_date < end.
HISTORY_START = dt.date(2012, 1, 6)
HISTORY_END = dt.date(2018, 5, 11)
#: First stored feature day; earlier days only warm up the windows.
STORE_FROM = dt.date(2012, 3, 1)
#: Default day of the feature cross-section.
DEFAULT_AS_OF = dt.date(2018, 4, 3)

FEATURE_COLUMNS = ["symbol", "trade_date", "mid_price", *FEATURE_NAMES]


def restrict_history(silver_df: DataFrame, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Half-open date range start <= trade_date < end (pushed into the scan when possible)."""
    return silver_df.filter((F.col("trade_date") >= F.lit(start)) & (F.col("trade_date") < F.lit(end)))


def features_from_silver(
    silver_df: DataFrame, start=HISTORY_START, end=HISTORY_END, store_from=STORE_FROM, asked: DataFrame | None = None
) -> DataFrame:
    """The feature store rows of every symbol in ``silver_df``, or only those that ``asked`` days look up.

    ``asked`` has a symbol and a ``day``; it looks up the symbol's latest row up to then.
    """
    f = feature_frame(restrict_history(silver_df, start, end), asked=asked)
    return f.filter(F.col("trade_date") >= F.lit(store_from)).select(*FEATURE_COLUMNS)


def features_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_from_silver(silver(spark, data_dir))


def _spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand_to_spine(spine_input(silver(spark, data_dir)))


def daily_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day of each symbol between its first and last trade, with prices."""
    return daily_spine_frame(silver(spark, data_dir))


def last_trade_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last earlier trade's mid price and age for every spine day, with and without backfill."""
    a = asof_columns(_spine(spark, data_dir), backfill=True)
    return a.select(
        "symbol",
        "trade_date",
        "lag_price",
        F.col("lag_distance").cast("int").alias("lag_distance"),
        "lag_price_nofill",
        F.col("lag_distance_nofill").cast("int").alias("lag_distance_nofill"),
    )


def second_last_trade_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade before the last earlier trade: its mid price and age from the spine day."""
    a = asof_columns(_spine(spark, data_dir), backfill=False)
    return a.select(
        "symbol",
        "trade_date",
        "lag_price_twice",
        F.col("second_last_price_distance").cast("int").alias("second_last_price_distance"),
    )


def rolling_price_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-day mean, deviation and count of mid prices, the day itself excluded."""
    r = trailing_features(silver(spark, data_dir), ["mid_price_ma_30", "mid_price_std_30", "mid_price_count_30"])
    return r.withColumn("mid_price_count_30", F.col("mid_price_count_30").cast("long"))


def rolling_spread_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-day mean spread, the day itself excluded."""
    return trailing_features(silver(spark, data_dir), ["spread_mean"])


def rolling_volume_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-day mean and total volume, the day itself excluded."""
    return trailing_features(silver(spark, data_dir), ["volume_ton_mean", "volume_ton_sum"])


def ewm_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-aware exponential mean and deviation of mid prices as of the day before."""
    columns = ["mid_price_ema_01", "mid_price_ema_03", "mid_price_estd_01", "mid_price_estd_03"]
    return trailing_features(silver(spark, data_dir), columns)


def calendar_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cyclical weekday, month and day-of-month encodings of every spine day."""
    c = calendar_columns(_spine(spark, data_dir))
    return c.select(
        "symbol",
        "trade_date",
        "weekday_sin",
        "weekday_cos",
        "month_sin",
        "month_cos",
        "day_of_month_sin",
        "day_of_month_cos",
    )


#: Folders of a stored feature table.  Each symbol lies in one of them, as a folder for
#: each symbol would take longer to write than the features take to work out.
SYMBOL_GROUPS = 32


def _symbol_group() -> Column:
    return F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_GROUPS)).cast("int")


def _write_by_symbol(rows: DataFrame, folder: str, mode: str = "static") -> None:
    """Write feature rows partitioned by groups of symbols, each symbol's rows together."""
    grouped = rows.withColumn("symbol_group", _symbol_group()).sortWithinPartitions("symbol_group", "symbol")
    grouped.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("symbol_group").parquet(folder)


def write_features(
    features: DataFrame, out_dir: str, labelled_dir: str, symbols: DataFrame | None = None
) -> None:
    """Write features partitioned by symbol, replacing the store or only the given symbols.

    With ``symbols``, every other symbol's stored features stay as they are.  The labelled subset
    (rows with a mid price) is taken from the written features, so they are worked out once.
    """
    spark = features.sparkSession
    if symbols is None:
        _write_by_symbol(features, out_dir)
        written = spark.read.schema(FEATURE_SCHEMA).parquet(out_dir)
        _write_by_symbol(written.where("mid_price is not null"), labelled_dir)
        return
    chosen = symbols.select("symbol").distinct()
    # A row without a date replaces the stored rows of a symbol that has none any more.
    features = features.unionByName(chosen, allowMissingColumns=True)
    if path_exists(spark, out_dir):
        # Other symbols of the same folders are written again as they are.
        stored = spark.read.schema(T.StructType([*FEATURE_SCHEMA, T.StructField("symbol_group", T.IntegerType())])).parquet(out_dir)
        groups = chosen.select(_symbol_group().alias("symbol_group")).distinct()
        others = stored.where("trade_date is not null").join(groups, "symbol_group", "left_semi").join(chosen, "symbol", "left_anti")
        features = features.unionByName(others.drop("symbol_group"))
    staged = run_folder(spark, "features")
    features.write.parquet(staged)
    written = spark.read.schema(FEATURE_SCHEMA).parquet(staged)
    _write_by_symbol(written, out_dir, "dynamic")
    _write_by_symbol(written.where("mid_price is not null or trade_date is null"), labelled_dir, "dynamic")
    remove_own_folder(spark, staged)


#: Stored feature table schema.
FEATURE_SCHEMA = T.StructType(
    [T.StructField("trade_date", T.DateType()), T.StructField("mid_price", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in FEATURE_NAMES]
    + [T.StructField("symbol", T.StringType())]
)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The stored feature table."""
    return (
        spark.read.schema(FEATURE_SCHEMA).parquet(path).filter(F.col("trade_date").isNotNull()).select(*FEATURE_COLUMNS)
    )


def build_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, labelled_dir: str | None = None, silver_df: DataFrame | None = None
) -> DataFrame:
    """Build and write the feature store for all symbols, and return it.

    ``silver_df`` may pass stored silver; else it is built from the report lines.
    """
    root = store_for(spark, data_dir)
    out_dir = out_dir or f"{root}/features"
    labelled_dir = labelled_dir or f"{root}/features_labelled"
    write_features(features_from_silver(silver(spark, data_dir) if silver_df is None else silver_df), out_dir, labelled_dir)
    return read_features(spark, out_dir)


def features_for_date(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, features: DataFrame | None = None
) -> DataFrame:
    """Every symbol's feature row on ``as_of``, from stored ``features`` or else from the report lines."""
    f = (features_frame(spark, data_dir) if features is None else features).filter(F.col("trade_date") == F.lit(as_of))
    return f.select("symbol", "mid_price", *FEATURE_NAMES)


def modelled_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue symbols supported for price models."""
    return (
        tables.instruments(spark, data_dir)
        .filter(F.col("modelled"))
        .select("symbol")
        .distinct()
    )


def refresh_features_for_symbols(
    spark: SparkSession,
    data_dir: str,
    symbols: DataFrame | list[str] | None = None,
    out_dir: str | None = None,
    labelled_dir: str | None = None,
) -> DataFrame:
    """Recompute and rewrite the feature store of chosen symbols only; return their rows.

    The symbol set (default: the modelled catalogue symbols) is applied to silver
    with a semi join before any feature work, so only those symbols are computed,
    and the write replaces only their partitions.
    """
    if symbols is None:
        chosen = modelled_symbols(spark, data_dir)
    elif isinstance(symbols, DataFrame):
        chosen = symbols.select("symbol").distinct()
    else:
        chosen = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    s = silver(spark, data_dir).join(chosen, "symbol", "left_semi")
    features = features_from_silver(s)
    root = store_for(spark, data_dir)
    out_dir = out_dir or f"{root}/features"
    labelled_dir = labelled_dir or f"{root}/features_labelled"
    write_features(features, out_dir, labelled_dir, chosen)
    return read_features(spark, out_dir).join(chosen, "symbol", "left_semi")


def naive_last_price_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting each April-2018 mid price by the last earlier trade's price."""
    f = features_frame(spark, data_dir).filter(
        (F.col("trade_date") >= F.lit(dt.date(2018, 4, 1)))
        & (F.col("trade_date") <= F.lit(dt.date(2018, 4, 30)))
        & F.col("mid_price").isNotNull()
        & F.col("lag_price").isNotNull()
    )
    err = F.col("lag_price") - F.col("mid_price")
    return f.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg("lag_distance").alias("mean_lag_distance"),
    )



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named like the input tables)
# ---------------------------------------------------------------------------

#: Adds ``spine``: every calendar day of each silver symbol, with that day's values.
SPINE_CTE_SQL = SILVER_CTE_SQL + """
, bounds AS (SELECT symbol, min(trade_date) AS lo, max(trade_date) AS hi FROM silver GROUP BY symbol)
, days AS (
  SELECT b.symbol, CAST(d AS DATE) AS trade_date
  FROM bounds b, LATERAL unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS g(d))
, spine AS (
  SELECT d.symbol, d.trade_date, s.symbol IS NOT NULL AS traded, s.mid_price, s.spread, s.volume_ton
  FROM days d LEFT JOIN silver s ON d.symbol = s.symbol AND d.trade_date = s.trade_date)
"""

DAILY_SPINE_SQL = SPINE_CTE_SQL + "SELECT * FROM spine\n"

_ROLLING = "OVER (PARTITION BY symbol ORDER BY trade_date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)"

ROLLING_PRICE_30D_SQL = SPINE_CTE_SQL + f"""
SELECT symbol, trade_date, avg(mid_price) {_ROLLING} AS mid_price_ma_30,
       COALESCE(stddev_samp(mid_price) {_ROLLING}, 0.0) AS mid_price_std_30,
       count(mid_price) {_ROLLING} AS mid_price_count_30
FROM spine
"""

ROLLING_SPREAD_30D_SQL = SPINE_CTE_SQL + f"""
SELECT symbol, trade_date, avg(spread) {_ROLLING} AS spread_mean FROM spine
"""

ROLLING_VOLUME_30D_SQL = SPINE_CTE_SQL + f"""
SELECT symbol, trade_date, avg(volume_ton) {_ROLLING} AS volume_ton_mean,
       COALESCE(sum(volume_ton) {_ROLLING}, 0.0) AS volume_ton_sum
FROM spine
"""

LAST_TRADE_ASOF_SQL = SPINE_CTE_SQL + """
, traded_days AS (SELECT symbol, trade_date AS d1, mid_price AS p1 FROM silver)
, asof_rows AS (
  SELECT s.symbol, s.trade_date, t.p1 AS lag_price_nofill,
         CAST(s.trade_date - t.d1 AS INTEGER) AS lag_distance_nofill
  FROM spine s ASOF LEFT JOIN traded_days t ON s.symbol = t.symbol AND s.trade_date > t.d1)
SELECT symbol, trade_date,
       first(lag_price_nofill IGNORE NULLS) OVER w AS lag_price,
       first(lag_distance_nofill IGNORE NULLS) OVER w AS lag_distance,
       lag_price_nofill, lag_distance_nofill
FROM asof_rows
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

SECOND_LAST_TRADE_ASOF_SQL = SPINE_CTE_SQL + """
, traded_days AS (
  SELECT symbol, trade_date AS d1,
         lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS d2,
         lag(mid_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS p2
  FROM silver)
SELECT s.symbol, s.trade_date, t.p2 AS lag_price_twice,
       CAST(s.trade_date - t.d2 AS INTEGER) AS second_last_price_distance
FROM spine s ASOF LEFT JOIN traded_days t ON s.symbol = t.symbol AND s.trade_date > t.d1
"""

CALENDAR_ENCODINGS_SQL = SPINE_CTE_SQL + """
SELECT symbol, trade_date,
       sin(2 * pi() * (isodow(trade_date) - 1) / 6.0) + 0.0 AS weekday_sin,
       cos(2 * pi() * (isodow(trade_date) - 1) / 6.0) + 0.0 AS weekday_cos,
       sin(2 * pi() * month(trade_date) / 11.0) + 0.0 AS month_sin,
       cos(2 * pi() * month(trade_date) / 11.0) + 0.0 AS month_cos,
       sin(2 * pi() * day(trade_date) / 31.0) + 0.0 AS day_of_month_sin,
       cos(2 * pi() * day(trade_date) / 31.0) + 0.0 AS day_of_month_cos
FROM spine
"""


def feature_store_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and month of the feature store: days, labelled days, complete days.

    A day is complete when all twenty features are present, and usable for models
    when it is also labelled.  Warm-up windows and gaps show up as months with few
    complete days.
    """
    f = features_frame(spark, data_dir)
    complete = all_features_present()
    labelled = F.col("mid_price").isNotNull()
    return f.groupBy("symbol", F.date_format("trade_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(labelled, 1)).alias("n_labelled"),
        F.count(F.when(complete, 1)).alias("n_complete"),
        F.count(F.when(complete & labelled, 1)).alias("n_usable"),
    )
