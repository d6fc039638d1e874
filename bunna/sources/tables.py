"""Reading the input tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data folder.
Reads go through the DataFrame reader so that Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunna.session import grouping_tasks


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A short digest of the tables' files: their paths, sizes and modification times."""
    digest = hashlib.sha1()
    for name in names:
        file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        files = read_table(spark, data_dir, name).select(F.xxhash64(file).alias("file")).distinct()
        digest.update(str(files.agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0]).encode())
    return digest.hexdigest()[:10]


#: Optional session setting: number of partitions to deal the report tables into.
SCAN_PARTITIONS_CONF = "bunna.scan.partitions"


def spread_scan(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan into ``bunna.scan.partitions`` partitions, if that is set.

    It helps where a table lies in few large row groups, each of which is read by
    one task.  By default a scan is left as it is and costs no shuffle.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df


def line_tasks(spark: SparkSession, data_dir: str) -> int | None:
    """How many tasks should group the report lines, see ``grouping_tasks``."""
    return grouping_tasks(spark, table_path(data_dir, "report_lines"))


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_scan(read_table(spark, data_dir, "report_lines"))


def warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouses")


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instruments")


def report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_scan(read_table(spark, data_dir, "report_files"))


def prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_requests")


def volume_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "volume_bands")


def tuning_space(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tuning_space")
