"""Stored models and features follow the report lines they are asked for."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from bunna.plans import features, models, prediction, statistics

TABLES = ["report_lines", "warehouses", "instruments", "tuning_space", "prediction_requests"]


def test_a_vanished_history_leaves_no_model_and_no_features(spark, tiny, tmp_path):
    data = f"{tmp_path}/tables"
    for name in TABLES:
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    first = {r.symbol: r for r in models.train_models(spark, data).collect()}
    again = {r.symbol: r for r in models.train_models(spark, data).collect()}
    assert first == again
    gone = next(s for s, r in first.items() if r.status == "ok")
    assert features.build_features(spark, data).where(F.col("symbol") == gone).count() > 0

    lines = spark.read.parquet(f"{tiny}/report_lines.parquet").where(~F.col("symbol").eqNullSafe(gone))
    lines.write.mode("overwrite").parquet(f"{data}/report_lines.parquet")
    now = {r.symbol: r for r in models.train_models(spark, data).collect()}
    assert (now[gone].status, now[gone].n_train, now[gone].coefficients) == ("insufficient_history", 0, None)
    assert all(now[s] == first[s] for s in first if s != gone)
    others = features.read_features(spark, f"{features.store_for(spark, data)}/features").where(F.col("symbol") != gone).count()
    assert features.refresh_features_for_symbols(spark, data, [gone]).count() == 0
    stored = features.read_features(spark, f"{features.store_for(spark, data)}/features")
    assert (stored.where(F.col("symbol") == gone).count(), stored.count()) == (0, others)
    assert features.build_features(spark, data).where(F.col("symbol") == gone).count() == 0


def test_training_resumes_after_a_stop(spark, tiny, tmp_path, monkeypatch):
    whole = {r.symbol: r for r in models.train_models(spark, tiny, f"{tmp_path}/a", f"{tmp_path}/a_trials").collect()}
    train, parts = models._train_and_save, []

    def stop_at_second(labelled, todo, *rest):
        parts.append({r.symbol for r in todo.collect()})
        if len(parts) == 2:
            raise InterruptedError
        train(labelled, todo, *rest)

    monkeypatch.setattr(models, "SYMBOLS_PER_SAVE", len(whole) // 2)
    monkeypatch.setattr(models, "_train_and_save", stop_at_second)
    target = f"{tmp_path}/b", f"{tmp_path}/b_trials"
    with pytest.raises(InterruptedError):
        models.train_models(spark, tiny, *target)
    assert {r.symbol: r for r in models.train_models(spark, tiny, *target).collect()} == whole
    assert parts[0] and not parts[0] & set.union(*parts[2:])


def test_volume_bands_of_any_width_and_number(spark):
    volumes = [None, -1.0, 0.0, 0.25, 0.99, 1.0, 1.99, 2.0, 7.75, 8.0, 1e6, 1e300]
    bands = [("open", 8.0, None), ("wide", 0.0, 1e9), ("below one", 0.25, 1.0), ("empty", 5.0, 5.0)] + [(f"n{i}", i / 4, (i + 1) / 4) for i in range(64)]
    found = statistics.assign_volume_band(spark.createDataFrame([(v,) for v in volumes], "volume_ton double"),
                                          spark.createDataFrame(bands, "band string, lower_ton double, upper_ton double"))
    expected = {(v, b) for v in volumes if v is not None for b, low, high in bands if low <= v and (high is None or v < high)}
    rows = [(r.volume_ton, r.band) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_one_gold_set_is_read_from_its_partition(spark, tiny):
    whole = statistics.build_gold(spark, tiny)
    part = statistics.gold_dimension_set(spark, tiny, "warehouse_name", f"{statistics.store_for(spark, tiny)}/gold")
    assert "PartitionFilters: [isnotnull(dimension_set" in part._jdf.queryExecution().toString()
    assert part.exceptAll(whole.where("dimension_set = 'warehouse_name'")).count() == 0 < part.count()


def test_payload_holds_the_value_and_each_feature(spark, tiny):
    scored = {r.request_id: r for r in prediction.score_requests_fixed_params(spark, tiny).collect()}
    rows = prediction.prediction_payload_json(spark, tiny).collect()
    assert rows
    for r in rows:
        text = json.dumps(json.loads(r.payload))
        assert all(name in text for name in features.FEATURE_NAMES)
        assert any(str(v) in text for v in scored[r.request_id] if isinstance(v, float))


def test_training_range_includes_both_ends(spark):
    from bunna.operators.models import labelled_rows

    days = [dt.date(2012, 3, 31), dt.date(2012, 4, 1), dt.date(2018, 3, 31), dt.date(2018, 4, 1)]
    rows = spark.createDataFrame([("S", d, 1.0) for d in days], "symbol string, trade_date date, mid_price double")
    kept = labelled_rows(rows.withColumns({n: F.lit(1.0) for n in features.FEATURE_NAMES}), spark.createDataFrame([("S",)], "symbol string"))
    assert {r.trade_date for r in kept.select("trade_date").collect()} == set(days[1:3])
