"""Rows named by their content, for tables whose ids may be null or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField


def row_key(id: str = "doc_id", text: str = "text") -> Column:
    """A number for each different pair of id and text; equal rows share it."""
    return F.xxhash64(F.lit("row"), F.col(f"`{id}`"), F.lit("text"), F.col(f"`{text}`"))


def passed_through(docs: DataFrame, text: str, results: str) -> list[StructField]:
    """The columns that stay beside the columns of the schema string ``results``.

    The text column goes; so does a column that has the name of a result.
    """
    taken = {text.lower(), *(c.split()[0].lower() for c in results.split(", "))}
    return [f for f in docs.schema.fields if f.name.lower() not in taken]
