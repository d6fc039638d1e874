"""Comparison and search of estimators, the market model and the as-of join, against brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from bunna.operators.asof import asof_join
from bunna.operators.estimators import elastic_net
from bunna.operators.models import design_matrix, labelled_rows
from bunna.operators.timeseries import FEATURE_NAMES
from bunna.plans import models, prediction
from bunna.plans.features import features_frame


@pytest.fixture(scope="module")
def histories(spark, sf001):
    rows = models.training_matrix(spark, sf001).toPandas().sort_values(["symbol", "trade_date"])
    return {s: (np.array(g["features"].tolist()), g["label"].to_numpy()) for s, g in rows.groupby("symbol")}


def fold_mean(x, y, fit):
    cuts = range(len(y) - 300, len(y), 100)
    return np.mean([np.mean((fit(x[:c], y[:c])(x[c : c + 100]) - y[c : c + 100]) ** 2) for c in cuts])


def test_estimators_compare_on_the_same_folds(spark, sf001, histories):
    def middle(x, y):  # an estimator of the test's own
        return lambda rows: np.full(len(rows), np.median(y))

    found = models.compare_estimators(spark, sf001, [*models.ESTIMATORS, ("middle", middle, [{}])]).collect()
    eligible = {s for s, (x, y) in histories.items() if len(y) > 300}
    assert eligible and {r.symbol for r in found} == eligible and len(found) == 15 * len(eligible)
    grid = {(r.symbol, r.alpha, r.l1_ratio): r.cv_mse for r in models.cv_mse_fixed_grid(spark, sf001).collect()}
    for r in found:
        x, y = histories[r.symbol]
        if r.estimator == "elastic_net":
            assert r.cv_mse == pytest.approx(grid[r.symbol, r.settings["alpha"], r.settings["l1_ratio"]], rel=1e-6)
        elif r.estimator == "nearest_days":
            k = int(r.settings["neighbours"])

            def fit(past, prices):
                def predict(rows):
                    return [np.mean([p for _, _, p in sorted((float(((a - row) ** 2).sum()), i, p) for i, (a, p) in enumerate(zip(past, prices)))[:k]]) for row in rows]
                return predict

            if r.symbol == min(eligible):
                assert r.cv_mse == pytest.approx(fold_mean(x, y, fit), rel=1e-9)
        else:
            expected = fold_mean(x, y, middle if r.estimator == "middle" else lambda *_: lambda rows: rows[:, 0])
            assert r.settings == {} and r.cv_mse == pytest.approx(expected, rel=1e-9)
    for s in eligible:
        own = [r for r in found if r.symbol == s]
        assert [r for r in own if r.is_best] == [min(own, key=lambda r: r.cv_mse)]


def test_penalised_fits_meet_their_optimality_conditions(histories):
    x, y = max(histories.values(), key=lambda h: len(h[1]))
    for intercept in ("yes", "no"):
        for alpha, share in ((0.5, 0.5), (50.0, 0.9)):
            predict = elastic_net(x, y, alpha, share, intercept)
            zero = predict(np.zeros((1, x.shape[1])))[0]
            b = predict(np.eye(x.shape[1])) - zero
            assert intercept == "yes" or zero == 0.0
            left = y - predict(x)
            pull = x.T @ left / len(y) - alpha * (1 - share) * b
            size = 1e-6 * np.abs(x).max() ** 2
            assert np.all(np.abs(pull) <= alpha * share + size)
            active = np.abs(b) > 1e-9
            assert np.allclose(pull[active], alpha * share * np.sign(b[active]), atol=size)
            assert intercept == "no" or abs(left.mean()) < 1e-6


def test_mixed_search_scores_its_settings(spark, sf001, histories):
    found = models.tune_mixed_space(spark, sf001).collect()
    eligible = {s for s, (x, y) in histories.items() if len(y) > 300}
    assert sorted((r.symbol, r.trial) for r in found) == sorted((s, t) for s in eligible for t in range(50))
    assert {r.fit_intercept for r in found} == {"yes", "no"}
    for r in found:
        assert 1e-6 <= r.alpha <= 500 and 0 <= r.l1_ratio <= 1
        if r.trial % 7 == 0:
            fit = lambda x, y: elastic_net(x, y, r.alpha, r.l1_ratio, r.fit_intercept)
            assert r.mse == pytest.approx(fold_mean(*histories[r.symbol], fit), rel=1e-9)
    for s in eligible:
        own = sorted((r for r in found if r.symbol == s), key=lambda r: r.trial)
        assert [r.trial for r in own if r.is_best] == [min(own, key=lambda r: r.mse).trial]


def test_market_model_fits_all_rows(spark, sf001, histories, tmp_path):
    features = features_frame(spark, sf001).checkpoint()
    rows = design_matrix(labelled_rows(features, features)).checkpoint()
    found = models.train_market_model(spark, sf001, f"{tmp_path}/model").collect()
    model = spark.read.parquet(f"{tmp_path}/model").first()
    data = rows.select("symbol", "features", "label").toPandas()
    x, y = np.array(data["features"].tolist()), data["label"].to_numpy()
    assert model.feature_names == FEATURE_NAMES and model.n_train == len(y)
    b = np.array(model.coefficients)
    left = y - x @ b - model.intercept
    pull = x.T @ (left - left.mean()) / len(y) - 0.5 * b
    assert abs(left.mean()) < 1e-6 and np.all(np.abs(pull) <= 0.5 + 1e-3)
    assert np.allclose(pull[b != 0], 0.5 * np.sign(b[b != 0]), atol=1e-3)
    own = data["symbol"].value_counts()
    april = {(r.symbol, r.trade_date): r for r in features.where("trade_date between '2018-04-01' and '2018-04-30'").dropna(subset=FEATURE_NAMES).collect()}
    assert {(r.symbol, r.trade_date) for r in found} == april.keys() and found
    for r in found:
        assert r.own_rows == own.get(r.symbol, 0)
        assert r.prediction == pytest.approx(model.intercept + np.dot(b, [april[r.symbol, r.trade_date][c] for c in FEATURE_NAMES]), rel=1e-9)

    one = max(histories, key=lambda s: len(histories[s][1]))
    alone = models.fit_market(rows.where(F.col("symbol") == one)).first()
    fixed = next(r for r in models.elastic_net_fixed_params(spark, sf001).collect() if r.symbol == one)
    assert np.allclose(alone.coefficients, fixed.coefficients, atol=1e-6)


def test_asof_join_equals_brute_force(spark, sf001):
    day = dt.date(2018, 1, 1)
    left = [(i, k, d and day + dt.timedelta(d)) for i, (k, d) in enumerate([("a", 5), ("a", 5), ("a", 1), ("b", 9), (None, 5), ("c", 5), ("a", None), ("a", 400)])]
    right = [("a", day + dt.timedelta(3), 1.0), ("a", day + dt.timedelta(5), None), ("b", day, 2.0), (None, day, 3.0), ("a", None, 4.0)]
    found = asof_join(spark.createDataFrame(left, "id int, k string, d date"), spark.createDataFrame(right, "k string, d date, v double"), "k", "d", "d")
    for r in found.collect():
        before = [x for x in right if r.k is not None and r.d is not None and x[0] == r.k and x[1] is not None and x[1] <= r.d]
        assert (r.matched and tuple(r.matched)) == max(before, key=lambda x: x[1], default=None), r

    features = features_frame(spark, sf001).checkpoint()
    rows = {}
    for r in features.collect():
        rows.setdefault(r.symbol, {})[r.trade_date] = r
    requests = {r.request_id: r.symbol for r in spark.read.parquet(f"{sf001}/prediction_requests.parquet").collect()}
    answers = prediction.request_features_asof(spark, sf001, features).collect()
    assert sorted(r.request_id for r in answers) == sorted(requests)
    for r in answers:
        days = [d for d in rows.get(requests[r.request_id], {}) if r.target_day is not None and d <= r.target_day]
        if not days:
            assert (r.feature_day, r.age_days, r.features) == (None, None, None)
        else:
            row = rows[requests[r.request_id]][max(days)]
            assert (r.feature_day, r.age_days) == (max(days), (r.target_day - max(days)).days)
            assert r.features == {c: row[c] for c in FEATURE_NAMES}
