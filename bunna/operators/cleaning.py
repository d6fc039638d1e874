"""Bronze -> silver: typing report lines, quarantining bad ones, keeping one line per key.

The winning line of a (symbol, trade_date) is the one with the highest
production_year, then the highest warehouse code, then the highest source_file,
then the highest source_row; at each step a null ranks above every value.  It is
picked with a grouped ``max`` over a null-aware struct key.  Lines are dealt out by
symbol and day first, so a hot symbol never lands whole in one task.

Lines that tie on all four keys (a file loaded twice, its cells formatted
differently or left blank) are told apart by their values in silver column
order: a value beats null and a larger value beats a smaller one, so the more
complete copy wins and the choice never depends on arrival or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunna.functions.parsing import (
    is_blank,
    null_first_key,
    parse_number,
    parse_percent,
    parse_trade_date,
    parse_whole_number,
)
from bunna.session import deal_out

#: Silver columns, in table order.
SILVER_COLUMNS = [
    "symbol",
    "trade_date",
    "warehouse",
    "warehouse_name",
    "production_year",
    "opening_price",
    "closing_price",
    "high",
    "low",
    "change",
    "percentage_change",
    "volume_ton",
    "spread",
    "mid_price",
    "source_file",
    "source_row",
]

#: Typed line columns, in table order.
TYPED_COLUMNS = [
    "source_file",
    "source_row",
    "symbol",
    "trade_date",
    "warehouse",
    "warehouse_name",
    "production_year",
    "opening_price",
    "closing_price",
    "high",
    "low",
    "change",
    "percentage_change",
    "volume_ton",
    "spread",
    "mid_price",
]

SILVER_KEY = ["symbol", "trade_date"]

#: Text cells that hold a plain number.
NUMBER_CELLS = ["opening_price", "closing_price", "high", "low", "change", "volume_ton"]

NO_SYMBOL = "no_symbol"
BAD_DATE = "bad_date"


def warehouse_lookup(warehouses: DataFrame) -> DataFrame:
    """The code -> name catalogue renamed for a join on the raw warehouse text."""
    return warehouses.select(F.col("code").alias("_wh_code"), F.col("name").alias("_wh_name"))


def parse_lines(lines: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Type every bronze line and tag it with a quarantine reason (null when usable).

    Keeps ``ingested_at`` and the raw ``trade_date`` text (as ``trade_date_text``) for
    audits.  The warehouse catalogue is a small dimension; Spark's planner broadcasts
    it when its measured size is under the broadcast threshold and falls back to a
    shuffle join otherwise.
    """
    trade_date = parse_trade_date("trade_date")
    reason = (
        F.when(is_blank("symbol"), F.lit(NO_SYMBOL))
        .when(trade_date.isNull(), F.lit(BAD_DATE))
    )
    # One expression for all number cells: written out for each, the generated code gets
    # too long for the JVM to compile, and runs several times slower.
    cells = F.array(*NUMBER_CELLS)
    read = lines.select(
        "source_file",
        "source_row",
        "symbol",
        trade_date.alias("trade_date"),
        "warehouse",
        parse_whole_number("production_year").alias("production_year"),
        F.transform(cells, parse_number).alias("_numbers"),
        parse_percent("percent_change").alias("percentage_change"),
        F.col("trade_date").alias("trade_date_text"),
        "ingested_at",
        reason.alias("reason"),
    )
    number = {c: F.col("_numbers")[i] for i, c in enumerate(NUMBER_CELLS)}
    typed = read.select(
        "source_file",
        "source_row",
        "symbol",
        "trade_date",
        "warehouse",
        "production_year",
        *[number[c].alias(c) for c in ["opening_price", "closing_price", "high", "low", "change"]],
        "percentage_change",
        number["volume_ton"].alias("volume_ton"),
        (number["high"] - number["low"]).alias("spread"),
        ((number["high"] + number["low"]) / F.lit(2.0)).alias("mid_price"),
        "trade_date_text",
        "ingested_at",
        "reason",
    )
    joined = typed.join(
        warehouse_lookup(warehouses), typed["warehouse"] == F.col("_wh_code"), "left"
    )
    return joined.withColumn(
        "warehouse_name", F.coalesce(F.col("_wh_name"), F.col("warehouse"))
    ).drop("_wh_code", "_wh_name")


def usable_lines(parsed: DataFrame) -> DataFrame:
    """Lines that may enter silver (no quarantine reason)."""
    return parsed.filter(F.col("reason").isNull())


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull())


def typed_lines(lines: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Usable lines with typed values, before deduplication, in typed column order."""
    return usable_lines(parse_lines(lines, warehouses)).select(*TYPED_COLUMNS)


#: Value columns that break ties between lines sharing all four rank keys.
TIE_BREAK_COLUMNS = [
    "warehouse_name",
    "opening_price",
    "closing_price",
    "high",
    "low",
    "change",
    "percentage_change",
    "volume_ton",
    "spread",
    "mid_price",
]


def winner_rank() -> Column:
    """Rank of a line within its key: higher wins, null beats any value at each step."""
    return null_first_key(
        F.col("production_year"),
        F.col("warehouse"),
        F.col("source_file"),
        F.col("source_row"),
    )


def tie_break(lines: DataFrame) -> Column:
    """Values deciding between lines equal on the rank keys: non-null and larger win."""
    return F.struct(*[F.col(c) for c in TIE_BREAK_COLUMNS if c in lines.columns])


def winning_line(lines: DataFrame, columns: list[str] | None = None) -> Column:
    """A struct whose maximum within a key is the winning line; its ``row`` holds ``columns`` without the key."""
    payload = [c for c in columns or SILVER_COLUMNS if c not in SILVER_KEY]
    return F.struct(winner_rank().alias("rank"), tie_break(lines).alias("tie"), F.struct(*payload).alias("row"))


def pick_winners(lines: DataFrame, columns: list[str] | None = None, tasks: int | None = None) -> DataFrame:
    """One row per (symbol, trade_date): the winning line, with ``columns`` kept; ``tasks`` as in ``grouping_tasks``."""
    columns = columns or SILVER_COLUMNS
    payload = [c for c in columns if c not in SILVER_KEY]
    # Spark sorts lines to find the maximum of a struct.  Few lines share a key, so a sort before
    # the shuffle would save no rows, and spill: the many lines of a compressed file are one task.
    best = deal_out(lines, tasks, *SILVER_KEY).groupBy(*SILVER_KEY).agg(F.max(winning_line(lines, columns)).alias("w"))
    return best.select(*SILVER_KEY, *[F.col(f"w.row.{c}").alias(c) for c in payload]).select(
        *columns
    )


def build_silver_frame(lines: DataFrame, warehouses: DataFrame, tasks: int | None = None) -> DataFrame:
    """Silver over bronze lines: typed, quarantined lines removed, one winner per key."""
    return pick_winners(usable_lines(parse_lines(lines, warehouses)), tasks=tasks)
