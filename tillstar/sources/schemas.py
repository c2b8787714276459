"""Declared schemas of the two ETL inputs and the seven warehouse tables.

Nothing is ever inferred: every reader passes one of these schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

MASTER_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_price", T.StringType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

MONEY = T.DecimalType(10, 2)
MONEY_TOTAL = T.DecimalType(20, 2)

DATE_DIMENSION_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.IntegerType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("day_of_month", T.IntegerType()),
        T.StructField("day_of_year", T.IntegerType()),
    ]
)

ORDER_DIMENSION_SCHEMA = T.StructType([T.StructField("order_id", T.LongType())])

CUSTOMER_DIMENSION_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)

PRODUCT_DIMENSION_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_price", MONEY),
    ]
)

STORE_DIMENSION_SCHEMA = T.StructType(
    [T.StructField("store_id", T.LongType()), T.StructField("store_name", T.StringType())]
)

SUPPLIER_DIMENSION_SCHEMA = T.StructType(
    [T.StructField("supplier_id", T.LongType()), T.StructField("supplier_name", T.StringType())]
)

SALES_FACT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("date_id", T.IntegerType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("sale", MONEY),
    ]
)

# Warehouse tables in load order: dimensions first, the fact last.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "date_dimension": DATE_DIMENSION_SCHEMA,
    "order_dimension": ORDER_DIMENSION_SCHEMA,
    "customer_dimension": CUSTOMER_DIMENSION_SCHEMA,
    "product_dimension": PRODUCT_DIMENSION_SCHEMA,
    "store_dimension": STORE_DIMENSION_SCHEMA,
    "supplier_dimension": SUPPLIER_DIMENSION_SCHEMA,
    "sales_fact": SALES_FACT_SCHEMA,
}

PRIMARY_KEYS: dict[str, str] = {
    "sales_fact": "transaction_id",
    "date_dimension": "date_id",
    "order_dimension": "order_id",
    "customer_dimension": "customer_id",
    "product_dimension": "product_id",
    "store_dimension": "store_id",
    "supplier_dimension": "supplier_id",
}

# Fact column -> referenced dimension table.
FOREIGN_KEYS: dict[str, str] = {
    "date_id": "date_dimension",
    "order_id": "order_dimension",
    "customer_id": "customer_dimension",
    "product_id": "product_dimension",
    "store_id": "store_dimension",
    "supplier_id": "supplier_dimension",
}

# Declared text sizes of the warehouse: VARCHAR(255) names, VARCHAR(10) gender.
TEXT_LIMITS: list[tuple[str, str, str, int]] = [
    ("customer_dimension", "customer_name", "customer_id", 255),
    ("customer_dimension", "gender", "customer_id", 10),
    ("product_dimension", "product_name", "product_id", 255),
    ("store_dimension", "store_name", "store_id", 255),
    ("supplier_dimension", "supplier_name", "supplier_id", 255),
]

# Largest magnitude a DECIMAL(10,2) column holds.
MONEY_LIMIT = "99999999.99"
