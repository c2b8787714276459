"""Attributes of the time of sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_history(clean_tx: DataFrame) -> DataFrame:
    """Each customer's name and gender with the days on which they were current.

    A day has the values of its last line. ``valid_to`` is a period's last day,
    NULL for the current one. Lines without a valid date count only for customers
    that have no others; both their dates are NULL. Lines are reduced to one per
    customer and day first, so a shared account is as small as any other.
    """
    latest = F.max(F.struct("received_at", "customer_name", "gender")).alias("latest")
    days = clean_tx.where("customer_id is not null").groupBy("customer_id", "order_date").agg(latest)
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    dated = F.max("order_date").over(Window.partitionBy("customer_id"))
    values = F.struct("latest.customer_name", "latest.gender")
    days = days.withColumn("values", values).withColumn("dated", dated).where("order_date is not null or dated is null")
    before = F.lag("values").over(by_day)
    starts = days.withColumn("before", before).where(~F.col("values").eqNullSafe(F.col("before")))
    return starts.select(
        "customer_id",
        "values.customer_name",
        "values.gender",
        F.col("order_date").alias("valid_from"),
        F.date_sub(F.lead("order_date").over(by_day), 1).alias("valid_to"),
    )
