"""Gold measures on the small hand-checkable cases."""

from __future__ import annotations

import datetime as dt

import pytest

from bunna.operators.aggregates import gold_by_sets

SILVER = (
    "symbol string, trade_date date, warehouse string, warehouse_name string, production_year int, "
    "opening_price double, closing_price double, high double, low double, change double, "
    "percentage_change double, volume_ton double, spread double, mid_price double, "
    "source_file string, source_row bigint"
)


# Silver rows below are made up for the tests.
def _row(day, close, vol, wh="Jimma Kersa", symbol="S"):
    return (symbol, dt.date(2018, 4, day), "JM", wh, 2017, close, close, close, close, 0.0, 0.0,
            vol, 0.0, close, "f", day)


def test_descriptive_percentiles_weighted(spark):
    rows = [_row(2, 100.0, 10.0), _row(3, 110.0, 20.0), _row(4, 130.0, 30.0), _row(5, 120.0, 40.0)]
    g = gold_by_sets(spark.createDataFrame(rows, SILVER), sets=[["symbol"]]).collect()[0]
    assert g["closing_price_std"] == pytest.approx(12.909944, abs=1e-6)
    assert g["closing_price_percentile_25"] == pytest.approx(107.5)
    assert g["closing_price_percentile_50"] == pytest.approx(115.0)
    assert g["closing_price_percentile_100"] == pytest.approx(130.0)
    assert g["weighted_mean_closing_price"] == pytest.approx(119.0)
    assert g["dimension_set"] == "symbol" and g["year"] is None


def test_single_zero_volume_row(spark):
    g = gold_by_sets(spark.createDataFrame([_row(2, 100.0, 0.0)], SILVER), sets=[["symbol"]]).collect()[0]
    assert g["closing_price_std"] is None
    assert g["weighted_mean_closing_price"] is None
    assert g["volume_ton_sum"] == 0.0


def test_null_key_joins_no_group(spark):
    rows = [_row(2, 100.0, 10.0, wh=None), _row(3, 110.0, 20.0)]
    g = gold_by_sets(spark.createDataFrame(rows, SILVER)).collect()
    by_set = {}
    for r in g:
        by_set.setdefault(r["dimension_set"], []).append(r)
    assert [r["opening_price_count"] for r in by_set["warehouse_name"]] == [1]
    assert [r["opening_price_count"] for r in by_set["warehouse_name_year"]] == [1]
    assert sum(r["opening_price_count"] for r in by_set["symbol"]) == 2
    assert len(by_set) == 9
