"""Dimension builders: calendar, order, customer, product, store, supplier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import calendar_columns


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One date_dimension row per day from ``start`` to ``end`` inclusive.

    A reversed range gives no rows.
    """
    days = max((end - start).days + 1, 0)
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(*calendar_columns(day))


def calendar_between(bounds: DataFrame, first: str = "first_day", last: str = "last_day") -> DataFrame:
    """Calendar rows for the inclusive range held by a one-row ``bounds`` DataFrame.

    Stays lazy: the range is expanded by Spark, not on the driver. A NULL
    bound (no data) gives no rows.
    """
    days = bounds.select(
        F.explode(
            F.when(F.col(first) <= F.col(last), F.sequence(F.col(first), F.col(last)))
        ).alias("_day")
    )
    return days.select(*calendar_columns(F.col("_day")))


def calendar_for_dates(dates: DataFrame, date_col: str = "order_date") -> DataFrame:
    """The calendar from the earliest to the latest non-NULL date of ``dates``."""
    bounds = dates.agg(F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day"))
    return calendar_between(bounds)


def order_dimension(tx: DataFrame) -> DataFrame:
    """Distinct non-NULL order numbers."""
    return tx.select("order_id").where(F.col("order_id").isNotNull()).distinct()


def latest_line_key() -> Column:
    """Greatest-wins key of a customer's lines; NULL is lowest in each field."""
    return F.struct("order_date", "received_at", "customer_name", "gender")


def customer_dimension(clean_tx: DataFrame) -> DataFrame:
    """One row per customer, name and gender from the customer's latest line.

    A partial aggregate per customer, so a hot account (the walk-in customer)
    is reduced on the map side before the shuffle.
    """
    latest = (
        clean_tx.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max(latest_line_key()).alias("_l"))
    )
    return latest.select(
        "customer_id", F.col("_l.customer_name").alias("customer_name"), F.col("_l.gender").alias("gender")
    )


def product_dimension(chosen: DataFrame) -> DataFrame:
    """One row per product from its chosen master row; an invalid price is 0.00."""
    return chosen.select("product_id", "product_name", F.col("price").alias("product_price"))


def _named_entity(master: DataFrame, key: str, name: str) -> DataFrame:
    return (
        master.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(name).alias(name))
    )


def store_dimension(master: DataFrame) -> DataFrame:
    """One row per store; the smallest spelling of its name (code-point order)."""
    return _named_entity(master, "store_id", "store_name")


def supplier_dimension(master: DataFrame) -> DataFrame:
    """One row per supplier; the smallest spelling of its name (code-point order)."""
    return _named_entity(master, "supplier_id", "supplier_name")
