"""Jobs that are given a stored layer start from it: the report lines are not there to be read."""

from __future__ import annotations

import datetime as dt

from bunna.plans import features, models, prediction


def test_a_store_of_many_symbols_has_few_folders(spark, tmp_path):
    names = [f"S{i}" for i in range(100)]
    row = lambda s, price: (dt.date(2018, 1, 2), price, *([0.0] * 20), s)
    out, labelled = f"{tmp_path}/features", f"{tmp_path}/labelled"
    write = lambda rows, *symbols: features.write_features(spark.createDataFrame(rows, features.FEATURE_SCHEMA), out, labelled, *symbols)
    prices = lambda path: {r.symbol: r.mid_price for r in features.read_features(spark, path).collect()}
    write([row(s, 1.0) for s in names])
    assert len(list(tmp_path.glob("features/symbol*"))) <= features.SYMBOL_GROUPS

    write([row("S1", 2.0), row("new", None)], spark.createDataFrame([("S1",), ("S2",), ("new",)], "symbol string"))
    now = dict.fromkeys(names, 1.0) | {"S1": 2.0}
    del now["S2"]  # processed, and without rows now
    assert prices(labelled) == now
    assert prices(out) == now | {"new": None}
