"""Data-quality reports of a load: quarantine, reconciliation and conflicts.

Every report is a plain aggregate or filter over the cleaned inputs, so each
costs one scan and at most one shuffle of pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.cleanse import CLEAN_TRANSACTION_COLUMNS
from tillstar.operators.dimensions import latest_line_key
from tillstar.operators.enrich import choice_key, attach_master, fitted_sale
from tillstar.sources.schemas import TRANSACTION_SCHEMA

# Quarantine issue codes, in reporting order.
ISSUE_CODES = [
    "null_order_id",
    "no_master_row",
    "invalid_date",
    "invalid_price",
    "null_quantity",
    "sale_out_of_range",
]

QUARANTINE_COLUMNS = CLEAN_TRANSACTION_COLUMNS + ["issues", "rejected"]


def classify_lines(clean_tx: DataFrame, chosen: DataFrame, small: bool | None = None) -> DataFrame:
    """Every cleaned line with its chosen master row (if any), issues and fate."""
    return with_issues(attach_master(clean_tx, chosen, how="left", small=small))


def with_issues(lines: DataFrame) -> DataFrame:
    """Add sale, issues and fate to lines that hold their master row, ``_matched``
    and ``_exact_sale``."""
    matched = F.col("_matched")
    fitted = fitted_sale(F.col("_exact_sale"))
    checks = {
        "null_order_id": F.col("order_id").isNull(),
        "no_master_row": ~matched,
        "invalid_date": ~F.col("date_valid"),
        "invalid_price": matched & ~F.col("price_valid"),
        "null_quantity": F.col("quantity").isNull(),
        "sale_out_of_range": matched & F.col("_exact_sale").isNotNull() & fitted.isNull(),
    }
    # The codes are distinct, so removing the NULL placeholders with array_except
    # keeps the list in order; unlike a lambda filter it stays in generated code.
    issues = F.array_except(
        F.array(*[F.when(checks[code], F.lit(code)) for code in ISSUE_CODES]),
        F.array(F.lit(None).cast("string")),
    )
    return lines.withColumn("sale", fitted).withColumn("issues", issues).withColumn(
        "rejected", F.col("order_id").isNull() | ~matched
    )


def quarantine(clean_tx: DataFrame, chosen: DataFrame, small: bool | None = None) -> DataFrame:
    """Lines excluded from the fact (rejected) or loaded with a defect."""
    lines = classify_lines(clean_tx, chosen, small)
    return lines.where(F.size("issues") > 0).select(*QUARANTINE_COLUMNS)


def reconciliation(clean_tx: DataFrame, chosen: DataFrame, small: bool | None = None) -> DataFrame:
    """One-row reconciliation of a batch load, computed in a single pass."""
    lines = classify_lines(clean_tx, chosen, small)
    matched = F.col("_matched")
    fact_row = matched & F.col("order_id").isNotNull()

    def n(cond):
        return F.count(F.when(cond, 1))

    return lines.agg(
        F.count(F.lit(1)).alias("feed_rows"),
        n(matched).alias("matched_rows"),
        n(~matched).alias("unmatched_rows"),
        n(matched & F.col("order_id").isNull()).alias("null_order_rows"),
        n(fact_row).alias("fact_rows"),
        n(matched & ~F.col("date_valid")).alias("invalid_date_rows"),
        n(matched & ~F.col("price_valid")).alias("invalid_price_rows"),
        n(fact_row & F.col("sale").isNull()).alias("null_sale_rows"),
        F.sum(F.when(fact_row, F.col("sale"))).cast("decimal(20,2)").alias("fact_sale_total"),
    )


def master_conflicts(clean_master: DataFrame) -> DataFrame:
    """Products with several master rows, their spread and the chosen row."""
    per_product = clean_master.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("master_rows"),
        F.count_distinct(F.when(F.col("price_valid"), F.col("price"))).alias("distinct_prices"),
        F.count_distinct("store_id").alias("distinct_stores"),
        F.count_distinct("supplier_id").alias("distinct_suppliers"),
        F.min(choice_key()).alias("_m"),
    )
    return per_product.where(F.col("master_rows") > 1).select(
        "product_id",
        "master_rows",
        "distinct_prices",
        "distinct_stores",
        "distinct_suppliers",
        F.col("_m.price").alias("chosen_price"),
        F.col("_m.price_valid").alias("chosen_price_valid"),
        F.col("_m.store_id").alias("chosen_store_id"),
        F.col("_m.supplier_id").alias("chosen_supplier_id"),
    )


def _name_conflicts(master: DataFrame, entity: str, key: str, name: str) -> DataFrame:
    spellings = (
        master.where(F.col(key).isNotNull() & F.col(name).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct(name).alias("name_count"), F.min(name).alias("chosen_name"))
    )
    return spellings.where(F.col("name_count") > 1).select(
        F.lit(entity).alias("entity"), F.col(key).alias("id"), "name_count", "chosen_name"
    )


def dimension_name_conflicts(master: DataFrame) -> DataFrame:
    """Suppliers and stores spelled more than one way in master data."""
    return _name_conflicts(master, "supplier", "supplier_id", "supplier_name").unionByName(
        _name_conflicts(master, "store", "store_id", "store_name")
    )


def customer_attribute_changes(clean_tx: DataFrame) -> DataFrame:
    """Customers whose (name, gender) pair differs between lines.

    Two partial aggregates: first per (customer, name, gender), then per
    customer, so a hot account is reduced before any shuffle.
    """
    pairs = (
        clean_tx.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "customer_name", "gender")
        .agg(F.count(F.lit(1)).alias("lines"), F.max(latest_line_key()).alias("_latest"))
    )
    per_customer = pairs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("lines").alias("lines"),
        F.max("_latest").alias("_latest"),
    )
    return per_customer.where(F.col("variants") > 1).select(
        "customer_id",
        "variants",
        "lines",
        F.col("_latest.customer_name").alias("latest_name"),
        F.col("_latest.gender").alias("latest_gender"),
    )


def repeated_transactions(tx: DataFrame) -> DataFrame:
    """Raw feed rows stored more than once, with their number of copies."""
    cols = TRANSACTION_SCHEMA.names
    return tx.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def pending_by_product(unmatched_lines: DataFrame) -> DataFrame:
    """Lines waiting for master data, summarised per product (NULL its own group)."""
    return unmatched_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("pending_lines"),
        F.sum("quantity").cast("long").alias("pending_units"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def late_arrivals_by_year(enriched: DataFrame, lag_days: int = 7) -> DataFrame:
    """Fact lines that reached the feed more than ``lag_days`` after their order date.

    One row per order year: late_lines, their exact late_sales and the
    largest lag in days. These lines change totals of periods that may have
    been reported already, so the report sizes the corrections. Lines with
    an invalid date or without an order number are not fact rows and do not
    count.
    """
    rows = enriched.where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
    # Days between the order date and the UTC day of arrival, whatever the session time zone.
    arrival_day = F.floor(F.unix_micros(F.col("received_at")) / F.lit(86_400_000_000))
    lag = arrival_day - F.unix_date(F.col("order_date"))
    late = rows.withColumn("_lag", lag).where(F.col("_lag") > lag_days)
    return late.groupBy(F.year("order_date").alias("sales_year")).agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.sum("sale").cast("decimal(20,2)").alias("late_sales"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )
