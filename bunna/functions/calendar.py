"""Calendar expressions: gold dimensions and cyclical encodings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Periods of the cyclical encodings as the reports' models use them: weekday 6,
# month 11, day of month 31.  With 6 and 11 Sunday encodes like Monday and
# December like January; callers may pass other periods.
WEEKDAY_PERIOD = 6.0
MONTH_PERIOD = 11.0
DAY_OF_MONTH_PERIOD = 31.0


def weekday_monday0(d: Column) -> Column:
    """Weekday number with Monday 0 and Sunday 6."""
    return ((F.dayofweek(d) + F.lit(5)) % F.lit(7)).cast("int")


def day_name(d: Column) -> Column:
    """Full English weekday name, Monday ... Sunday."""
    return F.date_format(d, "EEEE")


def calendar_dimensions(d: Column) -> list[Column]:
    """day (of month), month, year and day_of_week of a date, as gold keys."""
    return [
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        day_name(d).alias("day_of_week"),
    ]


def _angle(value: Column, period: float) -> Column:
    return F.lit(2.0 * math.pi) * value.cast("double") / F.lit(float(period))


def cyclical_encodings(
    d: Column,
    weekday_period: float = WEEKDAY_PERIOD,
    month_period: float = MONTH_PERIOD,
    day_of_month_period: float = DAY_OF_MONTH_PERIOD,
) -> list[Column]:
    """Sine and cosine of weekday (Monday 0), month (1-12) and day of month (1-31)."""
    w = _angle(weekday_monday0(d), weekday_period)
    m = _angle(F.month(d), month_period)
    k = _angle(F.dayofmonth(d), day_of_month_period)
    return [
        F.sin(w).alias("weekday_sin"),
        F.cos(w).alias("weekday_cos"),
        F.sin(m).alias("month_sin"),
        F.cos(m).alias("month_cos"),
        F.sin(k).alias("day_of_month_sin"),
        F.cos(k).alias("day_of_month_cos"),
    ]
