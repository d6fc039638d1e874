"""Report workbooks read straight from their folders, as a Spark data source for batches and streams.

``spark.read.format("report_workbooks").option("root", ...)`` gives the scan records of
``bunna.sources.workbook``.  Unlike Spark's own file sources it reads every file of a folder,
whatever its name or first character, and never a subfolder that is not named itself.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from bunna.sources.workbook import SCAN_SCHEMA, scan_file

#: Bytes of workbooks that one task reads; a larger file is a task of its own.
TASK_BYTES = 32 << 20


class Workbooks(InputPartition):
    """Paths, below the root, of the files that one task reads."""

    def __init__(self, paths: list[str]):
        self.paths = paths


class WorkbookFolders:
    """The files that lie directly in some folders below a root; by default in any folder."""

    def __init__(self, root: str, folders: list[str] | None):
        self.root, self.folders = root.rstrip("/"), folders

    def _open(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.root)

    def files(self) -> list[tuple[str, FileInfo]]:
        """(path below the root, file) of every file, each once, in the order of the paths."""
        system, base = self._open()
        if self.folders is None:
            found = system.get_file_info(FileSelector(base, recursive=True))
        else:
            chosen = {"/".join(p for p in (base, folder.strip("/")) if p) for folder in self.folders}
            found = [f for folder in sorted(chosen) for f in system.get_file_info(FileSelector(folder))]
        return sorted((f.path[len(base) :].lstrip("/"), f) for f in found if f.is_file)

    def tasks(self, files: list[tuple[str, FileInfo]]) -> list[Workbooks]:
        groups: list[list[str]] = []
        room = 0
        for path, file in files:
            if not groups or file.size > room:
                groups.append([])
                room = TASK_BYTES
            groups[-1].append(path)
            room -= file.size
        return [Workbooks(paths) for paths in groups]

    def records(self, task: Workbooks) -> Iterator[tuple]:
        system, base = self._open()
        for path in task.paths:
            with system.open_input_stream(f"{base}/{path}") as file:
                for record in scan_file(path, file.read()):
                    yield tuple(record.get(name) for name in SCAN_SCHEMA.names)


class WorkbookReader(DataSourceReader):
    def __init__(self, source: WorkbookFolders):
        self.source = source

    def partitions(self) -> list[InputPartition]:
        return self.source.tasks(self.source.files())

    def read(self, partition: Workbooks) -> Iterator[tuple]:
        return self.source.records(partition)


class WorkbookStreamReader(DataSourceStreamReader):
    """Files in the order of their modification times; one that lands later must not carry an earlier time."""

    def __init__(self, source: WorkbookFolders):
        self.source = source

    def initialOffset(self) -> dict:
        return {"time": -1, "path": ""}

    def latestOffset(self) -> dict:
        time, path = max(((f.mtime_ns, p) for p, f in self.source.files()), default=(-1, ""))
        return {"time": time, "path": path}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        after, upto = (start["time"], start["path"]), (end["time"], end["path"])
        return self.source.tasks([(p, f) for p, f in self.source.files() if after < (f.mtime_ns, p) <= upto])

    def read(self, partition: Workbooks) -> Iterator[tuple]:
        return self.source.records(partition)

    def commit(self, end: dict) -> None:
        """Nothing to release: the files stay where they are."""


class ReportWorkbooks(DataSource):
    """Options: ``root``, and ``folders``, a JSON list of folders below it."""

    @classmethod
    def name(cls) -> str:
        return "report_workbooks"

    def schema(self) -> StructType:
        return SCAN_SCHEMA

    def _source(self) -> WorkbookFolders:
        return WorkbookFolders(self.options["root"], json.loads(self.options.get("folders", "null")))

    def reader(self, schema: StructType) -> WorkbookReader:
        return WorkbookReader(self._source())

    def streamReader(self, schema: StructType) -> WorkbookStreamReader:
        return WorkbookStreamReader(self._source())


def scan_folders(spark: SparkSession, root: str, folders: list[str] | None = None) -> DataFrame:
    """Scan records of the files directly in ``folders`` below ``root``; by default in every folder."""
    spark.dataSource.register(ReportWorkbooks)
    return spark.read.format("report_workbooks").options(root=root, folders=json.dumps(folders)).load()


def _ship_by_value() -> None:
    """Send the reader to Python workers by value, so that they do not need this package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
