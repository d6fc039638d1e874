"""Workbooks read from folders give the lines of the landing table."""

from __future__ import annotations

from pathlib import Path

import pytest
from bunna.sources.report_folder import ReportWorkbooks


@pytest.fixture
def folders(spark, tiny, tmp_path):
    """The landed files on disk, with names that Spark's own file sources leave out."""
    names = {}
    for i, row in enumerate(spark.read.parquet(f"{tiny}/report_files.parquet").select("path", "content").collect()):
        name = f"raw/{'new/' if i % 3 == 0 else ''}{'_.'[i % 2]}{i}" if i % 4 else f"other/{i}.xlsx"
        path = tmp_path / "files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row.content)
        names[row.path] = name
    return f"{tmp_path}/files", names


def test_a_stream_reads_each_file_once(spark, folders, tmp_path):
    root, names = folders
    spark.dataSource.register(ReportWorkbooks)
    out = f"{tmp_path}/out"

    def run():
        stream = spark.readStream.format("report_workbooks").option("root", root).load().where("kind != 'line'")
        query = stream.select("path").writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/state").start(out)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return sorted(r.path for r in spark.read.parquet(out).collect())

    assert run() == sorted(names.values())
    (Path(root) / "raw" / "late").write_text("made up: not a workbook")
    assert run() == sorted([*names.values(), "raw/late"])
