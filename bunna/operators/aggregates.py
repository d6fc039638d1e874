"""Gold statistics: descriptive, percentile and volume-weighted measures over silver.

All measures are built-in aggregates, so Spark runs them with partial (map-side)
aggregation before the shuffle.  Sums follow the reports' convention: the sum of
no values is 0; every other statistic of no values is null.  A weighted mean is
the sum of ``value * volume_ton`` over rows where both are present, divided by the
group's whole volume (including rows whose value is null), and null when that
volume is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunna.functions.calendar import calendar_dimensions

VOLUME = "volume_ton"

#: The 43 gold measures in table order: (output name, kind, source column).
GOLD_MEASURES: list[tuple[str, str, str]] = [
    ("opening_price_count", "count", "opening_price"),
    ("opening_price_min", "min", "opening_price"),
    ("opening_price_max", "max", "opening_price"),
    ("opening_price_std", "std", "opening_price"),
    ("opening_price_x_volume_sum", "xvol", "opening_price"),
    ("weighted_mean_opening_price", "wmean", "opening_price"),
    ("closing_price_min", "min", "closing_price"),
    ("closing_price_max", "max", "closing_price"),
    ("closing_price_std", "std", "closing_price"),
    ("closing_price_percentile_25", "p25", "closing_price"),
    ("closing_price_percentile_50", "p50", "closing_price"),
    ("closing_price_percentile_100", "p100", "closing_price"),
    ("closing_price_x_volume_sum", "xvol", "closing_price"),
    ("weighted_mean_closing_price", "wmean", "closing_price"),
    ("high_min", "min", "high"),
    ("high_max", "max", "high"),
    ("high_std", "std", "high"),
    ("high_x_volume_sum", "xvol", "high"),
    ("weighted_mean_high", "wmean", "high"),
    ("low_min", "min", "low"),
    ("low_max", "max", "low"),
    ("low_std", "std", "low"),
    ("low_x_volume_sum", "xvol", "low"),
    ("weighted_mean_low", "wmean", "low"),
    ("change_min", "min", "change"),
    ("change_max", "max", "change"),
    ("change_std", "std", "change"),
    ("change_mean", "mean", "change"),
    ("change_x_volume_sum", "xvol", "change"),
    ("weighted_mean_change", "wmean", "change"),
    ("spread_min", "min", "spread"),
    ("spread_max", "max", "spread"),
    ("spread_std", "std", "spread"),
    ("spread_x_volume_sum", "xvol", "spread"),
    ("weighted_mean_spread", "wmean", "spread"),
    ("volume_ton_min", "min", "volume_ton"),
    ("volume_ton_max", "max", "volume_ton"),
    ("volume_ton_std", "std", "volume_ton"),
    ("volume_ton_mean", "mean", "volume_ton"),
    ("volume_ton_percentile_25", "p25", "volume_ton"),
    ("volume_ton_percentile_50", "p50", "volume_ton"),
    ("volume_ton_percentile_100", "p100", "volume_ton"),
    ("volume_ton_sum", "sum", "volume_ton"),
]

#: Gold dimension keys and their sets, each labelled by its keys joined with '_'.
GOLD_KEYS = ["day", "month", "year", "day_of_week", "symbol", "warehouse_name", "production_year"]
GOLD_SETS: list[list[str]] = [
    ["day"],
    ["month"],
    ["year"],
    ["day_of_week"],
    ["symbol"],
    ["warehouse_name"],
    ["production_year"],
    ["warehouse_name", "year"],
    ["symbol", "year"],
]

#: Types of the keys that are not whole numbers.
KEY_TYPES = {"day_of_week": "string", "symbol": "string", "warehouse_name": "string"}
#: Columns of the gold table.
GOLD_SCHEMA = ", ".join([
    "dimension_set string", *(f"{k} {KEY_TYPES.get(k, 'int')}" for k in GOLD_KEYS),
    *(f"{name} {'long' if kind == 'count' else 'double'}" for name, kind, _ in GOLD_MEASURES)])

_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p100": 1.0}


def zero_sum(c: Column) -> Column:
    """Sum that is 0 over no values."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def x_volume_sum(value: str, volume: str = VOLUME) -> Column:
    """Sum of value * volume over rows where both are present; 0 over none."""
    return zero_sum(F.col(value) * F.col(volume))


def weighted_mean(x_volume: Column, volume_sum: Column) -> Column:
    """Weighted mean from its two sums; null when the volume sum is 0."""
    return F.when(volume_sum != F.lit(0.0), x_volume / volume_sum)


def exact_percentiles(c: str, ps: list[float]) -> Column:
    """Exact percentiles, linearly interpolated at 0-based position p * (n - 1)."""
    return F.percentile(F.col(c), F.array(*[F.lit(float(p)) for p in ps]))


def _measure_aggs(measures: list[tuple[str, str, str]]) -> tuple[list[Column], list[Column]]:
    """Aggregate expressions and the projection that finishes them."""
    aggs: list[Column] = []
    finish: list[Column] = []
    percentile_cols: dict[str, list[str]] = {}
    for name, kind, src in measures:
        if kind in _PERCENTILES:
            percentile_cols.setdefault(src, []).append(kind)
    for src, kinds in percentile_cols.items():
        ordered = [k for k in ("p25", "p50", "p100") if k in kinds]
        aggs.append(exact_percentiles(src, [_PERCENTILES[k] for k in ordered]).alias(f"_pct_{src}"))
    need_volume = any(kind == "wmean" for _, kind, _ in measures)
    if need_volume:
        aggs.append(zero_sum(F.col(VOLUME)).alias("_vol_sum"))
    for name, kind, src in measures:
        if kind == "count":
            aggs.append(F.count(F.col(src)).alias(name))
        elif kind == "min":
            aggs.append(F.min(F.col(src)).alias(name))
        elif kind == "max":
            aggs.append(F.max(F.col(src)).alias(name))
        elif kind == "std":
            aggs.append(F.stddev_samp(F.col(src)).alias(name))
        elif kind == "mean":
            aggs.append(F.avg(F.col(src)).alias(name))
        elif kind == "sum":
            aggs.append(zero_sum(F.col(src)).alias(name))
        elif kind == "xvol":
            aggs.append(x_volume_sum(src).alias(name))
        elif kind == "wmean":
            aggs.append(x_volume_sum(src).alias(f"_xv_{name}"))
    for name, kind, src in measures:
        if kind in _PERCENTILES:
            ordered = [k for k in ("p25", "p50", "p100") if k in percentile_cols[src]]
            finish.append(F.col(f"_pct_{src}")[ordered.index(kind)].alias(name))
        elif kind == "wmean":
            finish.append(weighted_mean(F.col(f"_xv_{name}"), F.col("_vol_sum")).alias(name))
        else:
            finish.append(F.col(name))
    return aggs, finish


def aggregate_measures(
    df: DataFrame, keys: list[str], measures: list[tuple[str, str, str]]
) -> DataFrame:
    """Group by ``keys`` and compute ``measures`` (see ``GOLD_MEASURES`` for the kinds)."""
    aggs, finish = _measure_aggs(measures)
    return df.groupBy(*keys).agg(*aggs).select(*keys, *finish)


def with_calendar(silver: DataFrame) -> DataFrame:
    """Silver plus the calendar gold keys of its trade date."""
    return silver.select("*", *calendar_dimensions(F.col("trade_date")))


def gold_by_sets(
    silver: DataFrame,
    sets: list[list[str]] | None = None,
    measures: list[tuple[str, str, str]] | None = None,
) -> DataFrame:
    """All gold measures for every dimension set in one pass.

    One scan and one shuffle: ``GROUPING SETS`` expands each row once per set and
    the aggregation runs partial then final.  Groups whose active key is null are
    dropped (a null key joins no group); inactive keys are null.
    """
    sets = sets or GOLD_SETS
    measures = measures or GOLD_MEASURES
    keys = [k for k in GOLD_KEYS if any(k in s for s in sets)]
    base = with_calendar(silver).select(*keys, *{m[2] for m in measures} | {VOLUME})
    aggs, finish = _measure_aggs(measures)
    grouped = base.groupingSets([[F.col(k) for k in s] for s in sets], *keys).agg(
        F.grouping_id(*keys).alias("_gid"), *aggs
    )
    label = None
    keep = None
    for s in sets:
        gid = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in s)
        name = "_".join(s)
        active = F.lit(True)
        for k in s:
            active = active & F.col(k).isNotNull()
        label = (F.when(F.col("_gid") == gid, F.lit(name)) if label is None
                 else label.when(F.col("_gid") == gid, F.lit(name)))
        cond = (F.col("_gid") == gid) & active
        keep = cond if keep is None else keep | cond
    out = grouped.filter(keep).select(
        label.alias("dimension_set"),
        *[F.col(k) for k in GOLD_KEYS if k in keys],
        *[F.lit(None).cast(KEY_TYPES.get(k, "int")).alias(k) for k in GOLD_KEYS if k not in keys],
        *finish,
    )
    return out.select("dimension_set", *GOLD_KEYS, *[m[0] for m in measures])
