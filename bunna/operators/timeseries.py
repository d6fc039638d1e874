"""Daily time series per symbol: the calendar spine, as-of trades, rolling and exponential statistics.

The spine is built without a join.  Each silver row of a symbol knows the date of
the symbol's next trade (``lead``); exploding it over the days up to that date
yields every calendar day once.  The as-of features fall out of the same
expansion: on the traded day itself the last earlier trade is the previous silver
row (``lag``), on the following quiet days it is the row itself.

Statistics that look back over many days are worked out in one grouped task for each
symbol, so only silver rows are shuffled and never the many more days of the spine.
A symbol has at most one silver row per calendar day, so a group is bounded by the
span of history, not by how many lines a hot symbol trades.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bunna.functions.calendar import cyclical_encodings
from bunna.operators.symbol_days import EWM_ALPHAS, EWM_NUMBERS, ROLLING_DAYS, symbol_days, trade_states

SPINE_VALUES = ["mid_price", "spread", "volume_ton"]

#: The twenty model features, in model order.
FEATURE_NAMES = [
    "lag_price",
    "lag_distance",
    "lag_price_twice",
    "second_last_price_distance",
    "mid_price_ma_30",
    "mid_price_std_30",
    "mid_price_count_30",
    "mid_price_ema_01",
    "mid_price_ema_03",
    "mid_price_estd_01",
    "mid_price_estd_03",
    "spread_mean",
    "volume_ton_mean",
    "volume_ton_sum",
    "weekday_sin",
    "weekday_cos",
    "month_sin",
    "month_cos",
    "day_of_month_sin",
    "day_of_month_cos",
]

#: The features that a symbol's calendar encodings do not give.
TRAILING_FEATURES = FEATURE_NAMES[:14]


def by_symbol(order: Column | str = "trade_date") -> Window:
    return Window.partitionBy("symbol").orderBy(order)


# ---------------------------------------------------------------------------
# Exponentially weighted statistics
# ---------------------------------------------------------------------------

_EWM_TYPE = "struct<" + ",".join(f"{n}:double" for n in EWM_NUMBERS) + ">"


def ewm_values(state: Column, defined: Column, prefix: str = "") -> list[Column]:
    """The mean and the deviation that a state stands for, null where they are undefined."""
    return [c for sfx in EWM_ALPHAS for c in (
        F.when(defined, state[f"m_{sfx}"]).alias(f"{prefix}ema_{sfx}"),
        F.when(defined & (state[f"u_{sfx}"] > 0), F.sqrt(state[f"v_{sfx}"] / state[f"u_{sfx}"])).alias(f"{prefix}estd_{sfx}"))]


def _with_start(daily: DataFrame, saved: DataFrame | None) -> DataFrame:
    """Add the exponential state that each symbol starts from, and the day of its price, if any are ``saved``."""
    daily = daily.select("symbol", "trade_date", *SPINE_VALUES)
    if saved is None:
        return daily
    nothing = F.struct(*(F.lit(0.0).alias(n) for n in EWM_NUMBERS))
    start = F.coalesce(F.col("state").cast(_EWM_TYPE), nothing).alias("start")
    return daily.join(saved.select("symbol", start, F.col("state_day").alias("start_day")), "symbol")


def with_ewm_states(daily: DataFrame, saved: DataFrame | None = None) -> DataFrame:
    """Each silver row's date and mid price, the symbol's ``earlier`` trade date, and the exponential state after the row.

    ``daily`` has one row per (symbol, trade_date).  ``state_day`` is the day of the state's last
    price.  ``saved`` (symbol, state, state_day) lets its symbols go on from there, and keeps no
    others: prices up to that day do not count again.  A null state is a start from nothing.
    """
    schema = f"symbol string, trade_date date, mid_price double, earlier date, state {_EWM_TYPE}, state_day date"
    return _with_start(daily, saved).groupBy("symbol").applyInArrow(trade_states, schema)


# ---------------------------------------------------------------------------
# Spine and as-of features
# ---------------------------------------------------------------------------


def expand_to_spine(daily: DataFrame) -> DataFrame:
    """Every calendar day from each symbol's first to last silver row, with as-of trades.

    Output columns: symbol, trade_date, traded, the spine values (null on days
    without a trade), and the no-fill as-of columns ``_last_date``, ``_last_mid``,
    ``_second_date``, ``_second_mid`` (the last and second-last trade strictly
    before the day).
    """
    w = by_symbol()
    linked = daily.select(
        "*",
        F.lead("trade_date").over(w).alias("_next"),
        F.lag("trade_date").over(w).alias("_p_date"),
        F.lag("mid_price").over(w).alias("_p_mid"),
        F.lag("trade_date", 2).over(w).alias("_pp_date"),
        F.lag("mid_price", 2).over(w).alias("_pp_mid"),
    )
    quiet_days = F.coalesce(F.datediff("_next", "trade_date") - F.lit(1), F.lit(0))
    exploded = linked.select("*", F.explode(F.sequence(F.lit(0), quiet_days)).alias("_k"))
    traded = F.col("_k") == 0
    cols = [
        "symbol",
        F.date_add("trade_date", F.col("_k")).alias("trade_date"),
        traded.alias("traded"),
        *[F.when(traded, F.col(c)).alias(c) for c in SPINE_VALUES],
        F.when(traded, F.col("_p_date")).otherwise(F.col("trade_date")).alias("_last_date"),
        F.when(traded, F.col("_p_mid")).otherwise(F.col("mid_price")).alias("_last_mid"),
        F.when(traded, F.col("_pp_date")).otherwise(F.col("_p_date")).alias("_second_date"),
        F.when(traded, F.col("_pp_mid")).otherwise(F.col("_p_mid")).alias("_second_mid"),
    ]
    return exploded.select(*cols)


def asof_columns(spine: DataFrame, backfill: bool = True) -> DataFrame:
    """Add lag_price, lag_distance (backfilled if asked), their no-fill versions,
    lag_price_twice and second_last_price_distance."""
    t = F.col("trade_date")
    out = spine.withColumns(
        {
            "lag_price_nofill": F.col("_last_mid"),
            "lag_distance_nofill": F.datediff(t, F.col("_last_date")),
            "lag_price_twice": F.col("_second_mid"),
            "second_last_price_distance": F.datediff(t, F.col("_second_date")),
        }
    )
    if not backfill:
        return out.withColumns(
            {"lag_price": F.col("lag_price_nofill"), "lag_distance": F.col("lag_distance_nofill")}
        )
    # Next non-null value at this or a later day: a running frame over descending
    # dates (a frame ending at unboundedFollowing would be quadratic).
    back = by_symbol(F.col("trade_date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return out.withColumns(
        {
            "lag_price": F.last("lag_price_nofill", ignorenulls=True).over(back),
            "lag_distance": F.last("lag_distance_nofill", ignorenulls=True).over(back),
        }
    )


def trailing_features(
    daily: DataFrame, columns: list[str], backfill: bool = True, saved: DataFrame | None = None, only: dt.date | None = None,
    asked: DataFrame | None = None,
) -> DataFrame:
    """``columns`` of every calendar day of each symbol, any of mid_price and ``TRAILING_FEATURES``.

    Rolling statistics cover the days t-30 .. t-1, exponential ones all prices before day t;
    ``saved`` lets the latter go on from a state, see ``with_ewm_states``.  With ``only``, a day
    after all trades, each symbol has a row for that day alone.  With ``asked`` (symbol, day), only
    the latest row up to each of a symbol's asked days is kept, inside the symbol's task.
    """
    day = None if only is None else (only - dt.date(1970, 1, 1)).days

    def days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trades = pa.Table.from_batches(batches)
        for found in symbol_days(trades, day, day, backfill):
            symbol = pa.repeat(trades["symbol"][0], len(found["trade_date"]))
            yield pa.RecordBatch.from_arrays([symbol, *(found[c] for c in ["trade_date", *columns])], ["symbol", "trade_date", *columns])

    def looked_up(trades: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(trades) or not len(asked):
            return nothing
        upto = pc.min_element_wise(asked["day"], pc.max(trades["trade_date"]))
        found = pa.Table.from_batches(days(trades.to_batches()))
        return found.filter(pc.is_in(found["trade_date"], pc.unique(upto)))

    schema = ", ".join(["symbol string", "trade_date date", *(f"{c} double" for c in columns)])
    nothing = pa.schema([("symbol", pa.string()), ("trade_date", pa.date32()), *((c, pa.float64()) for c in columns)]).empty_table()
    trades = _with_start(daily, saved).groupBy("symbol")
    if asked is None:
        return trades.applyInArrow(days, schema)
    wanted = asked.select("symbol", "day").where("day is not null").distinct()
    return trades.cogroup(wanted.groupBy("symbol")).applyInArrow(looked_up, schema)


def calendar_columns(spine: DataFrame) -> DataFrame:
    return spine.select("*", *cyclical_encodings(F.col("trade_date")))


def spine_input(silver_df: DataFrame) -> DataFrame:
    """The silver columns the spine needs."""
    return silver_df.select("symbol", "trade_date", *SPINE_VALUES)


def daily_spine_frame(silver_df: DataFrame) -> DataFrame:
    s = expand_to_spine(spine_input(silver_df))
    return s.select("symbol", "trade_date", "traded", *SPINE_VALUES)


def feature_frame(
    silver_df: DataFrame, backfill: bool = True, saved: DataFrame | None = None, asked: DataFrame | None = None
) -> DataFrame:
    """All twenty features per symbol and calendar day (no date trimming).

    ``saved`` lets the exponential statistics go on from a state, see ``with_ewm_states``;
    ``asked`` keeps only the rows that its days look up, see ``trailing_features``.

    Columns: symbol, trade_date, mid_price, then ``FEATURE_NAMES`` in order, with
    the day counts as doubles.
    """
    return calendar_columns(trailing_features(silver_df, ["mid_price", *TRAILING_FEATURES], backfill, saved, asked=asked)).select(
        "symbol", "trade_date", "mid_price", *FEATURE_NAMES)


def coming_day_features(silver_df: DataFrame, day: dt.date) -> DataFrame:
    """``symbol``, ``last_trade`` and the twenty features on ``day``, from the trades before it.

    ``day`` needs no trade of its own: each symbol's calendar runs on from its last trade.
    """
    trades = silver_df.where(F.col("trade_date") < F.lit(day))
    f = calendar_columns(trailing_features(trades, TRAILING_FEATURES, backfill=False, only=day))
    return f.select("symbol", F.date_sub("trade_date", F.col("lag_distance").cast("int")).alias("last_trade"), *FEATURE_NAMES)


def all_features_present(cols: list[str] | None = None) -> Column:
    cols = cols or FEATURE_NAMES
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
