"""Comparing a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "report_lines",
    "report_files",
    "warehouses",
    "instruments",
    "prediction_requests",
    "volume_bands",
    "tuning_space",
]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 9):
    """The Spark DataFrame holds the same rows (columns by name) as the SQL result."""
    cols, ref = duck_rows(data_dir, sql)
    got_rows = spark_df.collect()
    assert set(spark_df.columns) == set(cols), (spark_df.columns, cols)
    got = sorted((tuple(_norm(r[c], digits) for c in cols) for r in got_rows), key=_key)
    exp = sorted((tuple(_norm(v, digits) for v in r) for r in ref), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
