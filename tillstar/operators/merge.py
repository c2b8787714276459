"""Upserts of an existing warehouse's tables with a new load.

Every merge keeps existing rows it does not replace exactly as stored
(repeats included) and is idempotent: merging the same input into its own
output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.dimensions import calendar_between, product_dimension
from tillstar.operators.fact import LINES_PER_ORDER


def merge_customers(existing: DataFrame, new_customers: DataFrame) -> DataFrame:
    """Feed customers replace every existing row of their id; others stay."""
    kept = existing.join(new_customers.select("customer_id"), "customer_id", "left_anti")
    return kept.unionByName(new_customers.select(*existing.columns))


def merge_products(existing: DataFrame, chosen: DataFrame) -> DataFrame:
    """Master products replace existing rows of their id, except that an
    invalid current price never overwrites a product that already exists."""
    new = product_dimension(chosen).join(chosen.select("product_id", "price_valid"), "product_id")
    known = existing.select("product_id").distinct().withColumn("_known", F.lit(True))
    incoming = new.join(known, "product_id", "left").where(F.col("price_valid") | F.col("_known").isNull())
    kept = existing.join(incoming.select("product_id"), "product_id", "left_anti")
    return kept.unionByName(incoming.select(*existing.columns))


def insert_new_keys(existing: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Existing rows unchanged plus candidate rows whose key has no existing row."""
    fresh = candidates.join(existing.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")
    return existing.unionByName(fresh.select(*existing.columns))


def merge_orders(existing: DataFrame, new_fact: DataFrame) -> DataFrame:
    """Existing orders plus each new fact order number not yet present, once."""
    orders = new_fact.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return insert_new_keys(existing, orders, "order_id")


def extend_dates(existing: DataFrame, new_fact_dates: DataFrame) -> DataFrame:
    """Existing calendar plus every missing day from its first day to the latest
    new fact date (gaps inside the existing range are filled as well)."""
    spans = existing.select(
        F.col("order_date").alias("_old"), F.lit(None).cast("date").alias("_new")
    ).unionByName(new_fact_dates.select(F.lit(None).cast("date").alias("_old"), F.col("order_date").alias("_new")))
    bounds = spans.agg(
        F.coalesce(F.min("_old"), F.min("_new")).alias("first_day"), F.max("_new").alias("last_day")
    )
    return insert_new_keys(existing, calendar_between(bounds), "date_id")


def order_offsets(touched: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order of a new load, the largest line number already used (0 if none).

    ``touched`` holds the existing fact rows of those orders. Every order gets
    an entry, so a recorded set of offsets also identifies the load.
    """
    used = touched.groupBy("order_id").agg(
        F.max(F.col("transaction_id") - F.col("order_id") * LINES_PER_ORDER).alias("line_offset")
    )
    return orders.join(used, "order_id", "left").select(
        "order_id", F.coalesce(F.col("line_offset"), F.lit(0)).cast("long").alias("line_offset")
    )
