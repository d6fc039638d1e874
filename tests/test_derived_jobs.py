"""Jobs without reference SQL, checked against brute-force versions on the same rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from bunna.plans import features


def _within_rank(values: list[float], p: float, got: float) -> bool:
    """``got`` is one of ``values`` whose 1-based rank r has |r - ceil(p n)| <= ceil(0.01 n)."""
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(p * n)
    tol = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_naive_error_and_cross_section(spark, sf001):
    rows = features.features_frame(spark, sf001).collect()
    april = [r for r in rows if dt.date(2018, 4, 1) <= r["trade_date"] <= dt.date(2018, 4, 30)
             and r["mid_price"] is not None and r["lag_price"] is not None]
    expected: dict = {}
    for r in april:
        expected.setdefault(r["symbol"], []).append(r)
    got = {r["symbol"]: r for r in features.naive_last_price_error(spark, sf001).collect()}
    assert set(got) == set(expected)
    for sym, rs in expected.items():
        err = np.array([r["lag_price"] - r["mid_price"] for r in rs])
        assert got[sym]["n"] == len(rs)
        assert got[sym]["mae"] == pytest.approx(np.mean(np.abs(err)))
        assert got[sym]["rmse"] == pytest.approx(math.sqrt(np.mean(err**2)))
        assert got[sym]["mean_lag_distance"] == pytest.approx(np.mean([r["lag_distance"] for r in rs]))
    day = dt.date(2018, 4, 3)
    cross = {r["symbol"]: r for r in features.features_for_date(spark, sf001).collect()}
    assert set(cross) == {r["symbol"] for r in rows if r["trade_date"] == day}


def test_feature_store_range_and_labels(spark, sf001):
    rows = features.features_frame(spark, sf001).collect()
    assert min(r["trade_date"] for r in rows) >= dt.date(2012, 3, 1)
    assert max(r["trade_date"] for r in rows) < dt.date(2018, 5, 11)
    keys = {(r["symbol"], r["trade_date"]) for r in rows}
    assert len(keys) == len(rows)


def test_feature_store_completeness(spark, sf001):
    rows = features.features_frame(spark, sf001).collect()
    got = {(r["symbol"], r["month"]): r for r in features.feature_store_completeness(spark, sf001).collect()}
    exp: dict = {}
    for r in rows:
        k = (r["symbol"], r["trade_date"].strftime("%Y-%m"))
        complete = all(r[c] is not None for c in features.FEATURE_NAMES)
        e = exp.setdefault(k, [0, 0, 0, 0])
        e[0] += 1
        e[1] += r["mid_price"] is not None
        e[2] += complete
        e[3] += complete and r["mid_price"] is not None
    assert set(got) == set(exp)
    for k, e in exp.items():
        g = got[k]
        assert [g["n_days"], g["n_labelled"], g["n_complete"], g["n_usable"]] == e


def test_model_coefficients_rank_by_size(spark, sf001):
    from bunna.plans import models

    ok = {r["symbol"]: r for r in models.train_models(spark, sf001).collect() if r["status"] == "ok"}
    coefs = models.model_coefficients(spark, sf001).collect()
    assert len(coefs) == 20 * len(ok)
    for r in coefs:
        assert ok[r["symbol"]]["coefficients"][r["position"]] == r["coefficient"]
        assert ok[r["symbol"]]["feature_names"][r["position"]] == r["feature"]
    for sym in ok:
        top = [r for r in coefs if r["symbol"] == sym and r["rank"] == 1][0]
        assert abs(top["coefficient"]) == max(abs(c) for c in ok[sym]["coefficients"])
