"""Column expressions that parse the text cells of the trade reports.

All of them are built-in Spark expressions, so they run inside whole-stage codegen
and never raise on dirty text: unreadable input gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A request date: four-digit year, one- or two-digit month and day, nothing else.
REQUEST_DATE_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"
# A plain decimal number with an optional sign.
DECIMAL_PATTERN = r"^[+-]?(?:\d++(?:\.\d*+)?|\.\d++)\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date of the parts, or null when they form no real calendar date."""
    text = F.concat_ws("-", year, month, day)
    return F.call_function("try_to_date", text, F.lit("yyyy-M-d"))


#: Trade date forms: month first "M/D/YYYY", or "YYYY-M-D", each checked after an
#: optional midnight time part " 00:00:00" is cut off.
_MDY_FORM = r"^\d{1,2}/\d{1,2}/\d{4}\z"
_YMD_FORM = r"^\d{4}-\d{1,2}-\d{1,2}\z"
_MIDNIGHT = " 00:00:00"


def parse_trade_date(c: Column | str) -> Column:
    """Parse a report's trade date; null for serial numbers, notes and impossible dates.

    The text must have one of the accepted forms exactly; the cast, which is much faster
    than a date parser, then rejects days that do not exist (such as 2018-02-30).
    """
    c = _as_col(c)
    text = F.when(c.endswith(F.lit(_MIDNIGHT)), c.substr(F.lit(1), F.length(c) - F.lit(len(_MIDNIGHT)))).otherwise(c)
    year_first = F.concat_ws("-", F.substring_index(text, "/", -1), F.translate(F.substring_index(text, "/", 2), "/", "-"))
    return F.when(text.rlike(_MDY_FORM), year_first).when(text.rlike(_YMD_FORM), text).try_cast("date")


def parse_request_date(c: Column | str) -> Column:
    """Parse a requested target date written exactly as YYYY-M-D (padding optional)."""
    c = _as_col(c)
    return F.when(
        c.rlike(REQUEST_DATE_PATTERN),
        _calendar_date(
            F.regexp_extract(c, REQUEST_DATE_PATTERN, 1),
            F.regexp_extract(c, REQUEST_DATE_PATTERN, 2),
            F.regexp_extract(c, REQUEST_DATE_PATTERN, 3),
        ),
    )


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_number(c: Column | str) -> Column:
    """Prices, change and volume: drop white space and thousands commas, read a decimal.

    '-', empty and unreadable text give null.
    """
    # Most cells need no more than this; only the others are searched for white space.
    plain = F.replace(_as_col(c), F.lit(","), F.lit(""))
    return F.coalesce(_decimal(plain), F.when(plain.rlike(r"(?U)\s"), _decimal(F.regexp_replace(plain, r"(?U)\s", ""))))


def parse_percent(c: Column | str) -> Column:
    """'2.50%' or '2.5' -> 0.025: trim white space and '%' at both ends, divide by 100."""
    plain = F.btrim(_as_col(c), F.lit(" %"))
    rare = F.when(plain.rlike(r"(?U)\s"), _decimal(F.regexp_replace(plain, r"(?U)^[\s%]+|[\s%]+$", "")))
    return F.coalesce(_decimal(plain), rare) / F.lit(100.0)


def parse_whole_number(c: Column | str) -> Column:
    """'2016' or '2016.0' -> 2016; fractions and text give null."""
    value = _decimal(F.trim(_as_col(c)))
    whole = value.try_cast("int")
    return F.when(whole == value, whole)


def is_blank(c: Column | str) -> Column:
    """True when the text is null or only white space."""
    c = _as_col(c)
    return c.isNull() | ~c.rlike(r"(?U)\S")


def null_first_key(*cols: Column) -> Column:
    """A sortable struct in which a null field ranks above every value.

    ``max`` over the struct then picks the row with the highest first column, then
    the highest second and so on, where null beats any value at each step.
    """
    fields = []
    for i, c in enumerate(cols):
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append(c.alias(f"v{i}"))
    return F.struct(*fields)
