"""Streaming ingest of landed workbooks and streaming scoring of prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bunna.plans.prediction import score_with_models, validate_requests
from bunna.session import ensure_checkpoint_dir
from bunna.sources.workbook import BRONZE_COLUMNS, bronze_lines, rejects, scan_landing
from bunna.streaming.common import (
    LANDED_FILE_SCHEMA,
    REQUEST_SCHEMA,
    file_stream,
    read_batches,
    run_to_completion,
    write_batch,
)


BRONZE_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("source_row", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in BRONZE_COLUMNS[2:]]
)
REJECT_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("reason", T.StringType())])
ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


class LandingStream:
    """Turns landed files into bronze lines and rejects, each file exactly once.

    The source delivers landed files (path, modified_at, size_bytes, content) in
    arrival order; for a folder of raw workbooks use
    ``spark.readStream.format("binaryFile")`` renamed to the same columns.  All
    lines of a file are written by the batch that holds the file.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        scan = scan_landing(batch).checkpoint()
        write_batch(bronze_lines(scan), f"{self.root}/bronze", batch_id)
        write_batch(rejects(scan), f"{self.root}/rejects", batch_id)

    def run(self, source_dir: str, files_per_batch: int = 1) -> None:
        ensure_checkpoint_dir(self.spark)
        stream = file_stream(self.spark, source_dir, LANDED_FILE_SCHEMA, files_per_batch)
        run_to_completion(stream, self.handle, f"{self.root}/_checkpoint")

    def bronze(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/bronze", BRONZE_SCHEMA).select(*BRONZE_COLUMNS)

    def rejects(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/rejects", REJECT_SCHEMA).select("path", "reason")


class RequestStream:
    """Answers streamed prediction requests, each exactly once, with fixed models.

    ``supported``, ``features`` and ``models`` are static tables built before the
    stream starts; every batch joins its requests to them.
    """

    def __init__(self, spark: SparkSession, root: str, supported: DataFrame, features: DataFrame, models: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.supported = supported
        self.features = features
        self.models = models

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        validated = validate_requests(batch, self.supported)
        write_batch(score_with_models(validated, self.features, self.models), f"{self.root}/answers", batch_id)

    def run(self, source_dir: str, files_per_batch: int = 1) -> None:
        stream = file_stream(self.spark, source_dir, REQUEST_SCHEMA, files_per_batch)
        run_to_completion(stream, self.handle, f"{self.root}/_checkpoint")

    def answers(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/answers", ANSWER_SCHEMA).select(
            "request_id", "status", "value"
        )
