"""Feature semantics on a gapped five-trade series (weekends and a 35-day gap)."""

from __future__ import annotations

import datetime as dt

import pytest

from bunna.operators.timeseries import feature_frame

# A made-up series of five trades.
SERIES = [
    ("S", dt.date(2018, 4, 2), 100.0, 2.0, 10.0),
    ("S", dt.date(2018, 4, 3), 110.0, 4.0, 20.0),
    ("S", dt.date(2018, 4, 6), 130.0, 6.0, 30.0),
    ("S", dt.date(2018, 4, 7), 120.0, 8.0, 40.0),
    ("S", dt.date(2018, 5, 12), 150.0, 10.0, 50.0),
]
SCHEMA = "symbol string, trade_date date, mid_price double, spread double, volume_ton double"

# day: (lag price, age, second price, age, ma, std, count, spread mean, volume mean, volume sum)
EXPECTED = {
    dt.date(2018, 4, 2): (None, None, None, None, None, 0.0, 0, None, None, 0.0),
    dt.date(2018, 4, 3): (100, 1, None, None, 100, 0.0, 1, 2, 10, 10),
    dt.date(2018, 4, 4): (110, 1, 100, 2, 105, 7.071068, 2, 3, 15, 30),
    dt.date(2018, 4, 6): (110, 3, 100, 4, 105, 7.071068, 2, 3, 15, 30),
    dt.date(2018, 4, 7): (130, 1, 110, 4, 113.333333, 15.275252, 3, 4, 20, 60),
    dt.date(2018, 5, 2): (120, 25, 130, 26, 115, 12.909944, 4, 5, 25, 100),
    dt.date(2018, 5, 3): (120, 26, 130, 27, 120, 10, 3, 6, 30, 90),
    dt.date(2018, 5, 7): (120, 30, 130, 31, 120, 0, 1, 8, 40, 40),
    dt.date(2018, 5, 8): (120, 31, 130, 32, None, 0, 0, None, None, 0),
    dt.date(2018, 5, 12): (120, 35, 130, 36, None, 0, 0, None, None, 0),
}
COLS = ["lag_price", "lag_distance", "lag_price_twice", "second_last_price_distance", "mid_price_ma_30",
        "mid_price_std_30", "mid_price_count_30", "spread_mean", "volume_ton_mean", "volume_ton_sum"]

EWM = {  # days: ema_01, estd_01, ema_03, estd_03
    dt.date(2018, 4, 3): (100, None, 100, None),
    dt.date(2018, 4, 5): (101, 7.071068, 103, 7.071068),
    dt.date(2018, 4, 7): (104.498191, 16.626353, 115.597201, 17.665663),
    dt.date(2018, 5, 1): (106.048372, 15.319943, 116.918040, 13.866559),
}


def _approx(v):
    return None if v is None else pytest.approx(v, abs=1e-6)


def test_spine_asof_rolling_without_backfill(spark):
    f = feature_frame(spark.createDataFrame(SERIES, SCHEMA), backfill=False)
    rows = {r["trade_date"]: r for r in f.collect()}
    assert len(rows) == 41
    for day, exp in EXPECTED.items():
        got = tuple(rows[day][c] for c in COLS)
        assert got == tuple(_approx(e) for e in exp), day


def test_backfill_changes_only_the_first_day(spark):
    plain = {r["trade_date"]: r for r in feature_frame(spark.createDataFrame(SERIES, SCHEMA), backfill=False).collect()}
    filled = {r["trade_date"]: r for r in feature_frame(spark.createDataFrame(SERIES, SCHEMA)).collect()}
    assert filled[dt.date(2018, 4, 2)]["lag_price"] == 100 and filled[dt.date(2018, 4, 2)]["lag_distance"] == 1
    for d in plain:
        if d != dt.date(2018, 4, 2):
            assert plain[d]["lag_price"] == filled[d]["lag_price"]


def test_exponential_statistics(spark):
    rows = {r["trade_date"]: r for r in feature_frame(spark.createDataFrame(SERIES, SCHEMA)).collect()}
    assert rows[dt.date(2018, 4, 2)]["mid_price_ema_01"] is None
    for day, exp in EWM.items():
        got = tuple(rows[day][c] for c in ("mid_price_ema_01", "mid_price_estd_01", "mid_price_ema_03", "mid_price_estd_03"))
        assert got == tuple(_approx(e) for e in exp), day


def test_calendar_encodings(spark):
    rows = {r["trade_date"]: r for r in feature_frame(spark.createDataFrame(SERIES, SCHEMA)).collect()}
    r = rows[dt.date(2018, 4, 3)]
    assert (r["weekday_sin"], r["weekday_cos"]) == (_approx(0.866025), _approx(0.5))
    assert (r["month_sin"], r["month_cos"]) == (_approx(0.755750), _approx(-0.654861))
    assert (r["day_of_month_sin"], r["day_of_month_cos"]) == (_approx(0.571268), _approx(0.820763))


def test_no_look_ahead(spark):
    """Changing a price on day t changes no feature on or before t (backfill off)."""
    base = {r["trade_date"]: r for r in feature_frame(spark.createDataFrame(SERIES, SCHEMA), backfill=False).collect()}
    moved = [s if s[1] != dt.date(2018, 4, 6) else (s[0], s[1], 999.0, s[3], s[4]) for s in SERIES]
    alt = {r["trade_date"]: r for r in feature_frame(spark.createDataFrame(moved, SCHEMA), backfill=False).collect()}
    for d, r in base.items():
        if d <= dt.date(2018, 4, 6):
            assert {k: v for k, v in r.asDict().items() if k != "mid_price"} == {
                k: v for k, v in alt[d].asDict().items() if k != "mid_price"}


def test_symbols_do_not_affect_each_other(spark):
    other = [("T", d, p + 1, s, v) for _, d, p, s, v in SERIES[:3]]
    alone = {r["trade_date"]: r.asDict() for r in feature_frame(spark.createDataFrame(SERIES, SCHEMA)).collect()}
    both = feature_frame(spark.createDataFrame(SERIES + other, SCHEMA)).filter("symbol = 'S'").collect()
    assert {r["trade_date"]: r.asDict() for r in both} == alone


def test_exponential_statistics_match_pandas_on_real_rows(spark, sf001):
    """pandas' gap-aware ewm (adjust=False, ignore_na=False) on the daily series, shifted a day."""
    import numpy as np
    import pandas as pd

    from bunna.plans import features

    spine = features.daily_spine(spark, sf001).select("symbol", "trade_date", "mid_price").toPandas()
    ours = features.ewm_price_stats(spark, sf001).toPandas().set_index(["symbol", "trade_date"]).sort_index()
    checked = 0
    for symbol, g in spine.groupby("symbol"):
        g = g.sort_values("trade_date")
        prices = g["mid_price"].astype(float).reset_index(drop=True)
        traded_days = pd.to_datetime(g.loc[g["mid_price"].notna(), "trade_date"])
        if len(traded_days) < 3 or traded_days.diff().max() > pd.Timedelta(days=60):
            continue  # pandas loses the deviation to cancellation after very long gaps
        got = ours.loc[symbol].reindex(pd.Index(g["trade_date"]))
        # The deviation is defined from the second earlier price on; before that pandas
        # can return a rounding artefact (0.0) where the value is undefined (null).
        two_before = (prices.notna().cumsum().shift(1) >= 2).to_numpy()
        for sfx, alpha in (("01", 0.1), ("03", 0.3)):
            ew = prices.ewm(alpha=alpha, adjust=False, ignore_na=False)
            exp_mean = ew.mean().shift(1).to_numpy()
            exp_std = ew.std().shift(1).to_numpy()
            got_mean = got[f"mid_price_ema_{sfx}"].to_numpy(dtype=float)
            got_std = got[f"mid_price_estd_{sfx}"].to_numpy(dtype=float)
            assert np.allclose(got_mean, exp_mean, rtol=1e-9, atol=1e-9, equal_nan=True), symbol
            assert np.isnan(got_std[~two_before]).all(), symbol
            assert np.allclose(got_std[two_before], exp_std[two_before], rtol=1e-6, atol=1e-6), symbol
        checked += 1
    assert checked > 0


def test_features_move_trades_and_not_calendar_days(spark):
    """A symbol's quiet days are worked out after the one shuffle, inside its own task."""
    trades = spark.createDataFrame(SERIES, SCHEMA)
    plan = feature_frame(trades)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Generate" not in plan and "Window" not in plan


def test_asked_days_keep_only_the_rows_they_look_up(spark):
    """Each asked day finds the symbol's latest row up to it, with the values of the whole calendar."""
    trades = spark.createDataFrame(SERIES, SCHEMA)
    rows = {r.trade_date: r for r in feature_frame(trades).collect()}
    first, last = min(rows), max(rows)
    days = [first - dt.timedelta(1), first, first + dt.timedelta(2), last, last + dt.timedelta(9), None]
    asked = spark.createDataFrame([("S", d) for d in days] + [("other", last), (None, last)], "symbol string, day date")
    found = feature_frame(trades, asked=asked).collect()
    assert sorted(found, key=lambda r: r.trade_date) == [rows[d] for d in sorted({first, first + dt.timedelta(2), last})]
