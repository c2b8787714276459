"""Order-date parsing and calendar attributes as JVM-side column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted till date formats, tried in this order.
DEFAULT_DATE_FORMATS: tuple[str, ...] = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy")

# Pattern letters and the exact number of digits each must have in the text.
_FIELD_DIGITS = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2}


def format_regex(fmt: str) -> str:
    """A regular expression that text must match in full to be read with ``fmt``.

    Till dates must have exactly four-digit years and two-digit fields. The
    shape is checked first, so acceptance never depends on how lenient the
    parser is; the parser then rejects impossible days.
    """
    out = []
    i = 0
    while i < len(fmt):
        for token, digits in _FIELD_DIGITS.items():
            if fmt.startswith(token, i):
                out.append(f"[0-9]{{{digits}}}")
                i += len(token)
                break
        else:
            ch = fmt[i]
            if ch.isalpha():
                raise ValueError(f"unsupported pattern letter {ch!r} in {fmt!r}")
            out.append(ch if ch.isdigit() else "\\" + ch)
            i += 1
    return "^" + "".join(out) + "$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_order_date(col: Column, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """Parse till text into a date, or NULL when no format matches a real day."""
    text = strip_space(col)
    attempts = [
        F.when(text.rlike(format_regex(fmt)), F.try_to_timestamp(text, F.lit(fmt)))
        for fmt in formats
    ]
    parsed = attempts[0] if len(attempts) == 1 else F.coalesce(*attempts)
    return parsed.cast("date")


def date_key(date_col: Column) -> Column:
    """The integer yyyyMMdd key of a date."""
    return (
        F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
    ).cast("int")


def weekday_name(date_col: Column) -> Column:
    """Upper-case English weekday name, such as TUESDAY."""
    return F.upper(F.date_format(date_col, "EEEE"))


def calendar_columns(date_col: Column) -> list[Column]:
    """The eight date_dimension columns derived from one date."""
    return [
        date_key(date_col).alias("date_id"),
        date_col.alias("order_date"),
        F.year(date_col).alias("year"),
        F.month(date_col).alias("month"),
        F.dayofmonth(date_col).alias("day"),
        weekday_name(date_col).alias("day_of_week"),
        F.dayofmonth(date_col).alias("day_of_month"),
        F.dayofyear(date_col).alias("day_of_year"),
    ]


def is_weekend(date_col: Column) -> Column:
    """Saturday or Sunday (dayofweek numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(date_col).isin(1, 7)
