"""Price text to exact money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.dates import strip_space
from tillstar.sources.schemas import MONEY

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
PRICE_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def price_text(col: Column) -> Column:
    """The price text with every dollar sign removed and outer white space trimmed."""
    return strip_space(F.translate(col, "$", ""))


def parse_price(col: Column) -> Column:
    """Exact decimal(10,2) price rounded half up, or NULL when malformed or too large."""
    text = price_text(col)
    return F.when(text.rlike(PRICE_NUMBER), text.try_cast(MONEY))
