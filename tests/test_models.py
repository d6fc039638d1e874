"""Folds, elastic-net fits, candidates and search on small and real data."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from bunna.operators.enet import enet_solve
from bunna.operators.models import (
    design_matrix,
    fold_roles,
    search_candidates_frame,
)
from bunna.operators.timeseries import FEATURE_NAMES
from bunna.plans import models


def _matrix(spark, n):
    rows = [("S", dt.date(2012, 4, 1) + dt.timedelta(days=i), True) for i in range(n)]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, complete boolean")
    for i, c in enumerate(FEATURE_NAMES):
        df = df.withColumn(c, F.lit(float(i)))
    return design_matrix(df.withColumn("mid_price", F.lit(1.0)))


def test_folds_with_450_rows(spark):
    roles = fold_roles(_matrix(spark, 450)).collect()
    for k, start in enumerate((150, 250, 350)):
        test = sorted(r["position"] for r in roles if r["fold"] == k and r["role"] == "test")
        train = sorted(r["position"] for r in roles if r["fold"] == k and r["role"] == "train")
        assert test == list(range(start, start + 100))
        assert train == list(range(start))


def test_300_rows_have_no_folds(spark):
    assert fold_roles(_matrix(spark, 300)).count() == 0


def test_one_feature_closed_form():
    x = np.array([1, 2, 3, 4.0])
    y = np.array([3, 5, 7, 9.0])
    G = np.array([[x.var()]])
    c = np.array([np.mean((x - x.mean()) * (y - y.mean()))])
    b = enet_solve(G, c, 1.0, 0.5)
    b0 = y.mean() - x.mean() * b[0]
    assert b[0] == pytest.approx(1.142857, abs=1e-6)
    assert b0 == pytest.approx(3.142857, abs=1e-6)
    assert round((b0 + 5 * b[0]) * 100) / 100 == 8.86


def _kkt_violation(X, y, b, b0, alpha, rho):
    n = len(y)
    g = X.T @ (X @ b + b0 - y) / n + alpha * (1 - rho) * b
    act = b != 0
    v1 = np.max(np.abs(g[act] + alpha * rho * np.sign(b[act])), initial=0.0)
    v2 = np.max(np.abs(g[~act]) - alpha * rho, initial=0.0)
    return max(v1, v2)


@pytest.mark.parametrize("alpha,rho", [(1.0, 0.5), (0.01, 0.1), (100.0, 0.9), (1e-6, 0.3), (500.0, 1.0), (3.0, 0.0)])
def test_solver_optimality_on_collinear_data(alpha, rho):
    rng = np.random.default_rng(7)
    n = 800
    base = np.cumsum(rng.normal(0, 10, n)) + 2000
    X = np.column_stack([base + rng.normal(0, 1, n) for _ in range(5)] + [rng.normal(0, 1, (n, 15))])
    y = base + rng.normal(0, 5, n)
    mx = X.mean(0)
    G = (X - mx).T @ (X - mx) / n
    c = (X - mx).T @ (y - y.mean()) / n
    b = enet_solve(G, c, alpha, rho)
    b0 = y.mean() - mx @ b
    assert _kkt_violation(X, y, b, b0, alpha, rho) < 1e-6


def test_fixed_fit_matches_optimality_on_real_rows(spark, sf001):
    matrix = models.training_matrix(spark, sf001).collect()
    fits = {r["symbol"]: r for r in models.elastic_net_fixed_params(spark, sf001).collect()}
    by_symbol = {}
    for r in matrix:
        by_symbol.setdefault(r["symbol"], []).append(r)
    assert set(fits) == {s for s, rs in by_symbol.items() if len(rs) >= 2}
    for s, rs in by_symbol.items():
        X = np.array([r["features"] for r in rs])
        y = np.array([r["label"] for r in rs])
        fit = fits[s]
        assert fit["n_train"] == len(rs)
        viol = _kkt_violation(X, y, np.array(fit["coefficients"]), fit["intercept"], 1.0, 0.5)
        assert viol < 1e-6, (s, viol)


def test_closed_form_query_agrees_with_solver(spark, sf001):
    closed = {r["symbol"]: r for r in models.one_feature_closed_form(spark, sf001).collect()}
    for s, rows in _rows_by_symbol(models.training_matrix(spark, sf001).collect()).items():
        x = np.array([r["features"][0] for r in rows])
        y = np.array([r["label"] for r in rows])
        b = enet_solve(np.array([[x.var()]]), np.array([np.mean((x - x.mean()) * (y - y.mean()))]), 1.0, 0.5)
        assert closed[s]["coefficient"] == pytest.approx(b[0], rel=1e-9, abs=1e-12)


def _rows_by_symbol(rows):
    out = {}
    for r in rows:
        out.setdefault(r["symbol"], []).append(r)
    return out


def test_cv_grid_matches_brute_force(spark, sf001):
    grid = {(r["symbol"], r["alpha"], r["l1_ratio"]): r for r in models.cv_mse_fixed_grid(spark, sf001).collect()}
    for s, rows in _rows_by_symbol(models.training_matrix(spark, sf001).collect()).items():
        rows.sort(key=lambda r: r["position"])
        n = len(rows)
        if n <= 300:
            assert not any(k[0] == s for k in grid)
            continue
        X = np.array([r["features"] for r in rows])
        y = np.array([r["label"] for r in rows])
        alpha, rho = 1.0, 0.5
        scores = []
        for k in range(3):
            start = n - (3 - k) * 100
            Xt, yt = X[:start], y[:start]
            mx = Xt.mean(0)
            G = (Xt - mx).T @ (Xt - mx) / len(yt)
            c = (Xt - mx).T @ (yt - yt.mean()) / len(yt)
            b = enet_solve(G, c, alpha, rho)
            b0 = yt.mean() - mx @ b
            pred = X[start:start + 100] @ b + b0
            scores.append(float(np.mean((y[start:start + 100] - pred) ** 2)))
        row = grid[(s, alpha, rho)]
        assert row["cv_mse"] == pytest.approx(np.mean(scores), rel=1e-6)
        assert row["mse_fold0"] == pytest.approx(scores[0], rel=1e-6)


def test_candidates_do_not_depend_on_other_symbols_or_partitions(spark):
    dims = [
        {"param": "alpha", "kind": "real", "low": 1e-6, "high": 500.0},
        {"param": "l1_ratio", "kind": "real", "low": 0.0, "high": 1.0},
    ]
    one = spark.createDataFrame([("A",)], "symbol string")
    many = spark.createDataFrame([(s,) for s in ["A", "B", "C", "D"]], "symbol string").repartition(3)
    a = {(r["symbol"], r["candidate_id"]): (r["alpha"], r["l1_ratio"]) for r in search_candidates_frame(one, dims).collect()}
    b = {(r["symbol"], r["candidate_id"]): (r["alpha"], r["l1_ratio"]) for r in search_candidates_frame(many, dims).collect()}
    assert all(b[k] == v for k, v in a.items())
    values = list(b.values())
    assert len(set(values)) == len(values)
    assert all(1e-6 <= al <= 500 and 0 <= r <= 1 for al, r in values)


def test_tuning_trials(spark, sf001):
    trials = models.tune_per_symbol(spark, sf001).collect()
    cands = {(r["symbol"], r["candidate_id"]): (r["alpha"], r["l1_ratio"]) for r in models.search_candidates(spark, sf001).collect()}
    by_symbol = _rows_by_symbol(trials)
    elig = {r["symbol"] for r in models.training_eligibility(spark, sf001).collect() if r["eligible"]}
    assert set(by_symbol) == elig
    for s, rows in by_symbol.items():
        rows.sort(key=lambda r: r["trial"])
        assert [r["trial"] for r in rows] == list(range(50))
        for r in rows[:10]:
            assert (r["alpha"], r["l1_ratio"]) == cands[(s, r["trial"])]
        assert sum(r["is_best"] for r in rows) == 1
        best = min(rows, key=lambda r: (r["mse"], r["trial"]))
        assert best["is_best"]
        assert all(1e-6 <= r["alpha"] <= 500 and 0 <= r["l1_ratio"] <= 1 for r in rows)


def test_tuned_models_are_optimal_and_consistent(spark, sf001):
    out = {r["symbol"]: r for r in models.train_models(spark, sf001).collect()}
    elig = {r["symbol"]: r for r in models.training_eligibility(spark, sf001).collect()}
    assert set(out) == set(elig)
    trials = _rows_by_symbol(models.tune_per_symbol(spark, sf001).collect())
    matrix = _rows_by_symbol(models.training_matrix(spark, sf001).collect())
    for sym, m in out.items():
        assert m["n_dropped"] == elig[sym]["n_dropped"]
        if not elig[sym]["eligible"]:
            assert m["status"] == "insufficient_history" and m["coefficients"] is None
            continue
        assert m["status"] == "ok" and m["n_train"] == elig[sym]["n_train"]
        best = [t for t in trials[sym] if t["is_best"]][0]
        assert (m["alpha"], m["l1_ratio"]) == (best["alpha"], best["l1_ratio"])
        assert m["cv_mse"] == pytest.approx(best["mse"], rel=1e-12)
        X = np.array([r["features"] for r in matrix[sym]])
        y = np.array([r["label"] for r in matrix[sym]])
        viol = _kkt_violation(X, y, np.array(m["coefficients"]), m["intercept"], m["alpha"], m["l1_ratio"])
        assert viol < 1e-6, (sym, viol)


def test_predictions_use_stored_features_and_models(spark, sf001):
    from bunna.plans import features, prediction

    preds = prediction.predict_mid_price(spark, sf001).collect()
    trained = {r["symbol"]: r for r in models.train_models(spark, sf001).collect()}
    feats = {(r["symbol"], r["trade_date"]): r for r in features.features_frame(spark, sf001).collect()}
    ok = [p for p in preds if p["status"] == "ok"]
    assert ok
    for p in ok:
        m = trained[p["symbol"]]
        y, mo, d = (int(x) for x in p["target_date"].split("-"))
        row = feats[(p["symbol"], dt.date(y, mo, d))]
        x = np.array([row[c] for c in FEATURE_NAMES])
        assert p["features"] == {c: row[c] for c in FEATURE_NAMES}
        assert p["value"] == pytest.approx(np.rint((m["intercept"] + x @ np.array(m["coefficients"])) * 100) / 100, abs=1e-9)
