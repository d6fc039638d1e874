"""The coming day's forecast and the month-by-month backtest, against brute-force versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from bunna.operators.timeseries import FEATURE_NAMES, coming_day_features, feature_frame
from bunna.plans import models, prediction
from bunna.plans.common import silver

DAY = dt.date(2018, 5, 11)


def test_coming_day_equals_the_row_that_a_trade_on_that_day_would_have(spark, tiny):
    trades = silver(spark, tiny).where(F.col("trade_date") < F.lit(DAY)).select("symbol", "trade_date", "mid_price", "spread", "volume_ton").cache()
    on_day = trades.select("symbol").distinct().select("symbol", F.lit(DAY).alias("trade_date"), F.lit(1.0).alias("mid_price"),
                                                       F.lit(2.0).alias("spread"), F.lit(3.0).alias("volume_ton"))
    with_trade = feature_frame(trades.unionByName(on_day), backfill=False).where(F.col("trade_date") == F.lit(DAY))
    expected = {r.symbol: r for r in with_trade.collect()}
    last = {r.symbol: r.last for r in trades.groupBy("symbol").agg(F.max("trade_date").alias("last")).collect()}
    rows = coming_day_features(trades, DAY).collect()
    assert len(rows) == len(expected) > 0
    for r in rows:
        assert r.last_trade == last[r.symbol]
        for name in FEATURE_NAMES:
            assert r[name] == pytest.approx(expected[r.symbol][name]), (r.symbol, name)


def test_forecast_status_and_value(spark, tmp_path):
    data = str(tmp_path)
    catalogue = [(s, True) for s in ("traded", "once", "untraded", "no model")] + [("other", False), (None, True)]
    spark.createDataFrame(catalogue, "symbol string, modelled boolean").write.parquet(f"{data}/instruments.parquet")
    days = [DAY - dt.timedelta(d) for d in (9, 4, 1, 0, -3)]
    trades = [(s, d, 100.0, 1.0, 2.0) for s in ("traded", "no model", "other") for d in days] + [("once", days[0], 100.0, 1.0, 2.0)]
    trades = spark.createDataFrame(trades, "symbol string, trade_date date, mid_price double, spread double, volume_ton double")
    saved = spark.createDataFrame(
        [(s, "ok", 0.125, [1.0] + [0.0] * 19) for s in ("traded", "once", "untraded")] + [("no model", "insufficient_history", None, None)],
        "symbol string, status string, intercept double, coefficients array<double>")
    found = {r.symbol: r for r in prediction.forecast_next_day(spark, data, DAY, saved, trades).collect()}
    assert {s: (r.status, r.value, r.last_trade) for s, r in found.items()} == {
        "traded": ("ok", 100.12, days[2]),
        "once": ("no_features", None, days[0]),
        "untraded": ("no_features", None, None),
        "no model": ("no_model", None, days[2]),
        None: ("no_model", None, None),
    }
    assert found["untraded"].features is None
    assert found["once"].features["lag_distance"] == 9.0 and found["once"].features["lag_price_twice"] is None


def _coordinate_descent(x, y, alpha, l1_ratio):
    b, mean_x, mean_y = np.zeros(x.shape[1]), x.mean(0), y.mean()
    xc, yc = x - mean_x, y - mean_y
    for _ in range(3000):
        for j in range(len(b)):
            rest = yc - xc @ b + xc[:, j] * b[j]
            pull = xc[:, j] @ rest / len(y)
            b[j] = np.sign(pull) * max(abs(pull) - alpha * l1_ratio, 0) / (xc[:, j] @ xc[:, j] / len(y) + alpha * (1 - l1_ratio))
        if np.abs(xc.T @ (yc - xc @ b) / len(y)).max() < 1e-12:
            break
    return lambda rows: mean_y + (rows - mean_x) @ b


def test_backtest_uses_earlier_rows_only(spark):
    rng = np.random.default_rng(5)
    days = [dt.date(2016, 1, 1) + dt.timedelta(i) for i in range(340)]
    x = rng.normal(size=(340, 2)) * [3, 1] + [50, 0]
    y = x @ [0.8, 0.5] + rng.normal(size=340)
    rows = [("S", d, row.tolist(), float(v)) for d, row, v in zip(days, x, y)] + [("short", d, [1.0, 2.0], 3.0) for d in days[:300]]
    schema = "symbol string, trade_date date, features array<double>, label double"
    found = sorted(models.walk_forward(spark.createDataFrame(rows[::-1], schema)).collect(), key=lambda r: r.month)
    assert [(r.symbol, r.month, r.n_train, r.n_test) for r in found] == [("S", dt.date(2016, 11, 1), 305, 30), ("S", dt.date(2016, 12, 1), 335, 5)]
    start = 305
    scores = {}
    for penalties in models.PENALTY_GRID:
        errors = []
        for cut in (5, 105, 205):
            fit = _coordinate_descent(x[:cut], y[:cut], *penalties)
            errors.append(np.mean((fit(x[cut : cut + 100]) - y[cut : cut + 100]) ** 2))
        scores[penalties] = np.mean(errors)
    best = min(scores, key=lambda p: (scores[p], p))
    error = _coordinate_descent(x[:start], y[:start], *best)(x[start:335]) - y[start:335]
    assert (found[0].alpha, found[0].l1_ratio) == best
    assert found[0].model_mse == pytest.approx(np.mean(error**2), rel=1e-6)
    assert found[0].baseline_mse == pytest.approx(np.mean((x[start:335, 0] - y[start:335]) ** 2))
