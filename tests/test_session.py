"""Output store layout: one folder per input folder, under the configured root."""

from __future__ import annotations

from bunna import session
from bunna.session import grouping_tasks, path_exists, store_for, store_root


def test_store_folders_are_per_input_folder(spark):
    root = store_root(spark)
    a = store_for(spark, "/data/sf0.01")
    b = store_for(spark, "/data/sf0.01/")
    c = store_for(spark, "/other/sf0.01")
    assert a == b
    assert a != c
    assert a.startswith(root) and a.rsplit("/", 1)[-1].startswith("sf0.01-")


def test_path_exists(spark, tiny):
    assert path_exists(spark, f"{tiny}/report_lines.parquet")
    assert not path_exists(spark, f"{tiny}/no_such_table.parquet")


def test_more_stored_lines_are_grouped_by_more_tasks(spark, tiny, monkeypatch):
    path = f"{tiny}/report_lines.parquet"
    assert grouping_tasks(spark, path) is None
    monkeypatch.setattr(session, "GROUPED_BYTES", 1000)
    tasks = grouping_tasks(spark, path)
    monkeypatch.setattr(session, "GROUPED_BYTES", 500)
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) and abs(grouping_tasks(spark, path) - 2 * tasks) <= 1
