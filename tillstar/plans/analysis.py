"""Analyses of the sales history beyond the fixed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import bounded_broadcast
from tillstar.sources.files import Warehouse
from tillstar.sources.schemas import MONEY_TOTAL

#: Products of an order that one task pairs with all others of that order.
PRODUCTS_PER_BLOCK = 500


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance.

    ``lift`` compares the orders with both to those expected if the two sold
    independently. A very large order is split: each block of its products is
    paired with all its products in a task of its own.
    """
    bought = fact.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    sizes = bought.groupBy("order_id").agg(F.ceil(F.count("*") / PRODUCTS_PER_BLOCK).cast("int").alias("blocks"))
    sized = bought.join(sizes, "order_id")
    first = sized.select("order_id", F.pmod(F.hash("product_id"), "blocks").alias("block"), F.col("product_id").alias("product_a"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    second = sized.select("order_id", every, F.col("product_id").alias("product_b"))
    pairs = first.join(second, ["order_id", "block"]).where("product_a < product_b")
    both = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both"))

    orders = bought.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = sizes.agg(F.count("*").alias("all_orders"))
    for end in ("a", "b"):
        both = both.join(orders.select(F.col("product_id").alias(f"product_{end}"), F.col("orders").alias(f"orders_{end}")), f"product_{end}")
    lift = F.col("orders_both").cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    # The one row of totals is joined to every pair.
    return both.crossJoin(F.broadcast(total)).select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def customer_retention(wh: Warehouse) -> DataFrame:
    """Customers won in each month who buy again in later months, and what they spend.

    Purchases are reduced to one row per customer and day before they meet the
    calendar, and to one per customer and month before cohorts are formed, so an
    account that many buyers share is no larger than others.
    """
    daily = wh.fact.where("customer_id is not null and date_id is not null").groupBy("customer_id", "date_id").agg(F.sum("sale").alias("sales"))
    days = wh.date.where("order_date is not null").select("date_id", F.trunc("order_date", "month").alias("month"))
    monthly = daily.join(days, "date_id").groupBy("customer_id", "month").agg(F.sum("sales").alias("sales"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    months = monthly.withColumn("cohort_month", cohort).withColumn("months_since", since)
    active = months.groupBy("cohort_month", "months_since").agg(
        F.count("*").alias("active_customers"), F.sum("sales").cast(MONEY_TOTAL).alias("total_sales")
    )
    won = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", won).select("cohort_month", "months_since", "cohort_customers", "active_customers", "total_sales")


def price_periods(versions: DataFrame) -> DataFrame:
    """Runs of a product's master versions with one valid price: product_id, price,
    valid_from and valid_to (exclusive, NULL while in force)."""
    by_time = Window.partitionBy("product_id").orderBy("valid_from")
    same = F.col("price_valid") & F.lag("price_valid").over(by_time) & (F.col("price") == F.lag("price").over(by_time))
    numbered = versions.withColumn("new", F.when(same, 0).otherwise(1)).withColumn("period", F.sum("new").over(by_time))
    last = F.max(F.struct("valid_from", "valid_to")).alias("last")
    runs = numbered.where("price_valid").groupBy("product_id", "period", "price").agg(F.min("valid_from").alias("valid_from"), last)
    return runs.select("product_id", "price", "valid_from", F.col("last.valid_to").alias("valid_to"))


def sales_by_price_period(feed: DataFrame, versions: DataFrame) -> DataFrame:
    """Lines and units that each product sold at each price it has had, and lines
    per day that the price was in force. A line counts when it was received."""
    periods = price_periods(versions)
    sold = feed.select("product_id", "received_at", "quantity").alias("line").join(
        bounded_broadcast(periods).alias("period"),
        (F.col("line.product_id") == F.col("period.product_id"))
        & (F.col("received_at") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("received_at") < F.col("valid_to"))),
    )
    counts = sold.groupBy("period.product_id", "valid_from").agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
    until = feed.agg(F.max("received_at").alias("latest"))
    micros = F.unix_micros(F.least("valid_to", "latest")) - F.unix_micros("valid_from")
    days = F.coalesce(F.greatest(micros, F.lit(0)), F.lit(0)) / F.lit(86_400_000_000.0)
    # The one row with the latest time is joined to every period.
    every = periods.join(counts, ["product_id", "valid_from"], "left").crossJoin(F.broadcast(until)).withColumn("days", days)
    lines, units = (F.coalesce(F.col(name), F.lit(0)).cast("long") for name in ("lines", "units"))
    per_day = F.when(F.col("days") > 0, lines / F.col("days"))
    return every.select("product_id", "price", "valid_from", "valid_to", lines.alias("lines"), units.alias("units"), "days", per_day.alias("lines_per_day"))
