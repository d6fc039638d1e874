"""Streaming jobs: the same final tables as the batch jobs, whatever the batch boundaries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from bunna.streaming.lines import LineChecks
from compare import _key, _norm

LINE_COLS = (
    "source_file string, source_row bigint, trade_date string, symbol string, warehouse string, "
    "production_year string, opening_price string, closing_price string, high string, low string, "
    "change string, percent_change string, volume_ton string, ingested_at timestamp_ntz"
)


def _lines():
    # Made-up report lines: three load times, a re-issued day, a repeat and a late line.
    def line(f, row, day, sym, year, high, low, vol, at):
        return (f, row, day, sym, "JM", year, "100", "101", high, low, "1", "1%", vol, at)

    t1, t2, t3 = (dt.datetime(2018, 4, d, 20) for d in (3, 4, 30))
    return [
        line("a", 4, "4/2/2018", "S", "2010", "110", "100", "5", t1),
        line("a", 5, "4/2/2018", "T", "2010", "210", "200", "6", t1),
        line("b", 4, "4/3/2018", "S", "2010", "120", "110", "7", t2),
        line("b", 4, "4/3/2018", "S", "2010", "120", "110", "7", t2),
        line("c", 4, "4/2/2018", "S", "2011", "130", "120", "8", t3),
        line("c", 5, "4/28/2018", "T", "2010", "230", "220", "9", t3),
        line("c", 6, "Total", None, None, None, None, "30", t3),
    ]


def _stage(spark, rows, batches, folder):
    df = spark.createDataFrame(rows, LINE_COLS)
    times = sorted({r[-1] for r in rows})
    for i, group in enumerate(batches):
        part = df.filter(F.col("ingested_at").isin([times[j] for j in group]))
        path = f"{folder}/b{i}"
        part.coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_000_000 + i, 1_000_000 + i))
    return folder


def _sorted(rows, cols):
    return sorted((tuple(_norm(r[c], 9) for c in cols) for r in rows), key=_key)


def test_restart_resumes_without_repeats(spark):
    wh = spark.createDataFrame([("JM", "Jimma Kersa")], "code string, name string")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"{root}/source"
    _stage(spark, _lines(), [[0], [1]], source)
    job = LineChecks(spark, wh, f"{root}/out")
    job.run(f"{source}/*")
    # A third and a fourth arrival land after the stop; the fourth holds a line
    # 23 days behind the newest trade date seen before it.
    later = [r for r in _lines() if r[-1].day == 30]
    t4 = dt.datetime(2018, 5, 2, 20)
    later.append(("d", 4, "4/5/2018", "S", "JM", "2010", "100", "101", "120", "110", "1", "1%", "4", t4))
    _stage(spark, later, [[0], [1]], f"{root}/more")
    os.rename(f"{root}/more/b0", f"{source}/b2")
    os.rename(f"{root}/more/b1", f"{source}/b3")
    job.run(f"{source}/*")
    daily = {(r["symbol"], r["trade_date"]): r for r in job.daily_volume().collect()}
    assert daily[("S", dt.date(2018, 4, 3))]["n_lines"] == 1
    late = job.late_lines().collect()
    assert [(r["symbol"], r["lag_days"], r["max_seen"]) for r in late] == [("S", 23, dt.date(2018, 4, 28))]
    assert ("S", dt.date(2018, 4, 5)) not in daily
    # The re-issued line comes from another file, so both lines of that day count.
    assert daily[("S", dt.date(2018, 4, 2))]["n_lines"] == 2
