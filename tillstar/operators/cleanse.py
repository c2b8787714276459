"""Cleansing of the raw feed and the raw master data.

Both keep every input row (repeats included) and flag what they could not
parse instead of dropping it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import DEFAULT_DATE_FORMATS, date_key, parse_order_date
from tillstar.functions.prices import parse_price
from tillstar.sources.schemas import MONEY

CLEAN_TRANSACTION_COLUMNS = [
    "order_id",
    "order_date",
    "date_id",
    "product_id",
    "customer_id",
    "customer_name",
    "gender",
    "quantity",
    "received_at",
    "date_valid",
]

CLEAN_MASTER_COLUMNS = [
    "product_id",
    "product_name",
    "product_price",
    "price",
    "price_valid",
    "supplier_id",
    "supplier_name",
    "store_id",
    "store_name",
    "loaded_at",
]


def clean_transactions(tx: DataFrame, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """Parse the order date text into a date and its yyyyMMdd key.

    A line whose text matches none of ``formats`` exactly, or names no real
    day, gets NULL order_date and date_id and ``date_valid = false``. Other
    columns pass through untouched (names are not trimmed or normalised).
    """
    parsed = tx.withColumn("_date", parse_order_date(F.col("order_date"), formats))
    return parsed.select(
        "order_id",
        F.col("_date").alias("order_date"),
        date_key(F.col("_date")).alias("date_id"),
        "product_id",
        "customer_id",
        "customer_name",
        "gender",
        "quantity",
        "received_at",
        F.col("_date").isNotNull().alias("date_valid"),
    )


def clean_master_prices(master: DataFrame) -> DataFrame:
    """Parse the price text to decimal(10,2); malformed prices become 0.00, flagged."""
    parsed = master.withColumn("_price", parse_price(F.col("product_price")))
    return parsed.select(
        "product_id",
        "product_name",
        "product_price",
        F.coalesce(F.col("_price"), F.lit(0).cast(MONEY)).alias("price"),
        F.col("_price").isNotNull().alias("price_valid"),
        "supplier_id",
        "supplier_name",
        "store_id",
        "store_name",
        "loaded_at",
    )
