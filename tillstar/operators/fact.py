"""The sales fact: six keys, a generated transaction id and the sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FACT_COLUMNS = [
    "transaction_id",
    "date_id",
    "order_id",
    "customer_id",
    "product_id",
    "store_id",
    "supplier_id",
    "sale",
]

# Lines of one order are numbered in this order; ties are identical fact rows.
LINE_ORDER = ["order_date", "product_id", "customer_id", "customer_name", "gender", "quantity", "received_at"]

# transaction_id = order_id * LINES_PER_ORDER + line number.
LINES_PER_ORDER = 10000


def number_lines(enriched: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Add ``transaction_id`` to enriched lines with a non-NULL order_id.

    Lines are numbered from 1 within their order. ``offsets`` (order_id,
    line_offset) shifts the numbers of orders that already have rows, as in an
    incremental load. The job fails if a number would reach 10000.
    """
    rows = enriched.where(F.col("order_id").isNotNull())
    window = Window.partitionBy("order_id").orderBy(*[F.col(c).asc_nulls_first() for c in LINE_ORDER])
    rows = rows.withColumn("_n", F.row_number().over(window).cast("long"))
    if offsets is not None:
        rows = rows.join(offsets, "order_id", "left").withColumn(
            "_n", F.col("_n") + F.coalesce(F.col("line_offset"), F.lit(0)).cast("long")
        )
    return rows.withColumn("transaction_id", transaction_id(F.col("order_id"), F.col("_n"))).drop(
        "_n", "line_offset"
    )


def transaction_id(order_id: Column, line: Column) -> Column:
    """order_id * 10000 + line; fails the job if a line number reaches 10000."""
    return (
        F.when(
            line >= LINES_PER_ORDER,
            F.raise_error(F.lit("an order has 10000 or more fact lines; transaction_id would overflow")),
        )
        .otherwise(order_id * LINES_PER_ORDER + line)
        .cast("long")
    )


def sales_fact(enriched: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Fact rows of the enriched lines; lines with a NULL order_id are excluded."""
    return number_lines(enriched, offsets).select(*FACT_COLUMNS)
