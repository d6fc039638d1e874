"""Shared inputs of the named jobs: silver built from the report lines of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bunna.operators.cleaning import build_silver_frame, parse_lines
from bunna.sources import tables


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report line, typed and tagged with its quarantine reason."""
    return parse_lines(tables.report_lines(spark, data_dir), tables.warehouses(spark, data_dir))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver over all report lines of ``data_dir`` (one winning line per symbol and day)."""
    return build_silver_frame(
        tables.report_lines(spark, data_dir), tables.warehouses(spark, data_dir), tables.line_tasks(spark, data_dir)
    )
