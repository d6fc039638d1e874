"""Request validation order and scoring on hand-made requests."""

from __future__ import annotations

import datetime as dt

from bunna.plans.prediction import rounded_prediction, validate_requests


def test_validation_order(spark):
    # Requests made up for the test, including malformed ones.
    requests = spark.createDataFrame(
        [
            (1, "LUBP4", "2018-04-01"),
            (2, "LUBP4", "2018-4-3"),
            (3, "NOPE", "junk"),
            (4, "LUBP4", "2018-04-31"),
            (5, "LUBP4", "2018-05-01"),
            (6, None, "2018-04-02"),
            (7, "lubp4", "2018-04-02"),
            (8, "LUBP4", None),
            (9, "LUBP4 ", "2018-04-02"),
        ],
        "request_id bigint, symbol string, target_date string",
    )
    supported = spark.createDataFrame([("LUBP4",)], "symbol string")
    got = {r["request_id"]: (r["status"], r["target_day"]) for r in validate_requests(requests, supported).collect()}
    assert got[1] == ("valid", dt.date(2018, 4, 1))
    assert got[2] == ("valid", dt.date(2018, 4, 3))
    assert got[3] == ("unknown_symbol", None)
    assert got[4] == ("bad_date", None)
    assert got[5] == ("out_of_range", dt.date(2018, 5, 1))
    assert got[6][0] == "unknown_symbol"
    assert got[7][0] == "unknown_symbol"
    assert got[8] == ("bad_date", None)
    assert got[9][0] == "unknown_symbol"


def test_rounding_is_half_to_even(spark):
    df = spark.createDataFrame([([1.0], 0.0, [1.015]), ([1.0], 0.0, [2.125]), ([2.0], 1.0, [3.0])],
                               "b array<double>, b0 double, x array<double>")
    got = [r[0] for r in df.select(rounded_prediction(df["b"], df["b0"], df["x"])).collect()]
    assert got == [1.01, 2.12, 7.0]


def test_every_request_gets_one_row(spark, sf001):
    from bunna.plans.prediction import score_requests_fixed_params
    from bunna.sources import tables

    out = score_requests_fixed_params(spark, sf001)
    n_req = tables.prediction_requests(spark, sf001).count()
    rows = out.collect()
    assert len(rows) == n_req == len({r["request_id"] for r in rows})
    assert all((r["value"] is not None) == (r["status"] == "ok") for r in rows)
