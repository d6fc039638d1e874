"""Parsing rules and winner selection on small hand-made lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bunna.functions.parsing import (
    parse_number,
    parse_percent,
    parse_request_date,
    parse_trade_date,
    parse_whole_number,
)
from bunna.operators.cleaning import build_silver_frame

LINE_COLS = (
    "source_file string, source_row bigint, trade_date string, symbol string, warehouse string, "
    "production_year string, opening_price string, closing_price string, high string, low string, "
    "change string, percent_change string, volume_ton string, ingested_at timestamp"
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_numbers(spark):
    got = one_col(spark, ["1,250.50", "980", None, "-", " 1,230.50 ", "", "abc", "-3.5"], parse_number)
    assert got == [1250.5, 980.0, None, None, 1230.5, None, None, -3.5]


def test_percent(spark):
    got = one_col(spark, ["2.5%", "-1.5%", "3", " 2.50% ", "1,5%", None], parse_percent)
    assert got == [0.025, -0.015, 0.03, 0.025, None, None]


def test_whole_year(spark):
    assert one_col(spark, ["2016", "2016.0", "2016.5", "x", None], parse_whole_number) == [2016, 2016, None, None, None]


def test_trade_dates(spark):
    values = ["4/2/2018", "2018-04-03", "2018-4-3 00:00:00", "4/31/2018", "43101", "Total",
              "2018-02-30", "12/31/2017 00:00:00", "4/2/2018 12:00:00", None]
    exp = [dt.date(2018, 4, 2), dt.date(2018, 4, 3), dt.date(2018, 4, 3), None, None, None, None,
           dt.date(2017, 12, 31), None, None]
    assert one_col(spark, values, parse_trade_date) == exp


def test_request_dates(spark):
    values = ["2018-04-01", "2018-4-3", "2018-04-31", "2018/04/03", " 2018-04-03", "2018-04-03 00:00:00", None]
    exp = [dt.date(2018, 4, 1), dt.date(2018, 4, 3), None, None, None, None, None]
    assert one_col(spark, values, parse_request_date) == exp


# Report lines below are made up for the tests.
def _line(row, year, wh, high="1250", low="1190", symbol="S1", day="4/2/2018", volume="10"):
    return ("f", row, day, symbol, wh, year, "1200", "1230", high, low, "30", "2.5%", volume,
            dt.datetime(2018, 4, 3))


def _silver(spark, lines, warehouses=(("JM", "Jimma Kersa"),)):
    df = spark.createDataFrame(lines, LINE_COLS)
    wh = spark.createDataFrame(list(warehouses), "code string, name string")
    return build_silver_frame(df, wh)


def test_winners_do_not_depend_on_the_number_of_tasks(spark):
    lines = [_line(i, str(2000 + i % 7), "JM", symbol=f"S{i % 5}") for i in range(40)]
    df, wh = spark.createDataFrame(lines, LINE_COLS), spark.createDataFrame([("JM", "Jimma Kersa")], "code string, name string")
    dealt = build_silver_frame(df, wh, 13)
    assert dealt.rdd.getNumPartitions() == 13
    assert sorted(dealt.collect()) == sorted(build_silver_frame(df, wh).collect())


def test_winner_highest_year_then_code(spark):
    lines = [_line(1, "2009", "JM"), _line(2, "2010", "BG"), _line(3, "2010", "HW"), _line(4, "2010", "HW")]
    rows = _silver(spark, lines).collect()
    assert len(rows) == 1 and rows[0]["source_row"] == 4


def test_null_year_wins(spark):
    lines = [_line(1, "2009", "JM"), _line(2, "2010", "BG"), _line(4, "2010", "HW"), _line(5, None, "BG")]
    rows = _silver(spark, lines).collect()
    assert rows[0]["source_row"] == 5


def test_spread_mid_and_names(spark):
    lines = [_line(1, "2010", "JM"), _line(2, "2010", "ZZ", symbol="S2"), _line(3, "2010", "jm", symbol="S3")]
    rows = {r["symbol"]: r for r in _silver(spark, lines).collect()}
    assert rows["S1"]["spread"] == 60.0 and rows["S1"]["mid_price"] == 1220.0
    assert rows["S1"]["warehouse_name"] == "Jimma Kersa"
    assert rows["S2"]["warehouse_name"] == "ZZ"
    assert rows["S3"]["warehouse_name"] == "jm"


def test_bad_lines_never_reach_silver(spark):
    lines = [_line(1, "2010", "JM", symbol=None), _line(2, "2010", "JM", symbol="  "),
             _line(3, "2010", "JM", day="Total"), _line(4, "2010", "JM", day="2018-02-30"),
             _line(5, "2010", "JM")]
    rows = _silver(spark, lines).collect()
    assert [r["source_row"] for r in rows] == [5]


def test_symbols_compare_exactly(spark):
    lines = [_line(1, "2010", "JM", symbol="WKBT2"), _line(2, "2010", "JM", symbol="wkbt2"),
             _line(3, "2010", "JM", symbol="WKBT2 ")]
    assert _silver(spark, lines).count() == 3


def test_copies_with_a_blank_cell_pick_the_complete_one(spark):
    full = _line(7, "2010", "JM")
    blank = _line(7, "2010", "JM", volume=None)
    for order in ([full, blank], [blank, full]):
        rows = _silver(spark, order).collect()
        assert rows[0]["volume_ton"] == 10.0


def test_line_ends_and_no_break_spaces(spark):
    from pyspark.sql import functions as F

    from bunna.functions.parsing import is_blank, parse_number, parse_request_date

    row = spark.range(1).select(
        parse_request_date(F.lit("2018-4-3\n")).alias("ended"), parse_request_date(F.lit("2018-4-3")).alias("plain"),
        parse_number(F.lit("1\u00a0230.5")).alias("number"), is_blank(F.lit("\u00a0 ")).alias("blank")).first()
    assert row.ended is None and str(row.plain) == "2018-04-03"
    assert row.number == 1230.5 and row.blank


def test_text_categories_are_drawn_as_they_are(spark):
    from bunna.operators.models import search_candidates_frame

    dims = [{"param": "selection", "kind": "categorical", "choices": ["cyclic", "random"]}, {"param": "size", "kind": "categorical", "choices": ["1", "2.5"]}]
    rows = search_candidates_frame(spark.createDataFrame([("S",)], "symbol string"), dims, n=40).collect()
    assert {r.selection for r in rows} == {"cyclic", "random"} and {r.size for r in rows} == {1.0, 2.5}


def test_lines_are_sorted_only_after_the_shuffle(spark):
    """A sort of all lines of a file would spill, and hardly merge any."""
    plan = _silver(spark, [_line(1, "2010", "JM")])._jdf.queryExecution().executedPlan().toString()
    after, before = plan.split("Exchange hashpartitioning(symbol", 1)
    assert "SortAggregate" in after and "SortAggregate" not in before
