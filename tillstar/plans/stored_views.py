"""Stored results of the two report views, kept current by merges.

Sales are stored summed by the fact's own keys, before any dimension is joined. A
merge adds the sums of its new sales and joins the dimensions anew, so it never
reads old sales, and rows that only now get their product, store, supplier or day
count from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans import reports
from tillstar.sources.files import Warehouse, read_folders, read_warehouse
from tillstar.sources.releases import LoadFolders, current_tables, publish, release

# Table of sums -> the keys that its view needs.
_SUMS = {"store_product_sums": ["store_id", "product_id"], "supplier_day_sums": ["supplier_id", "date_id"]}

_VIEWS = {
    reports.STORE_ANALYSIS_VIEW: ("store_product_sums", reports.store_analysis_view),
    reports.SUPPLIER_PERFORMANCE_VIEW: ("supplier_day_sums", reports.supplier_performance_view),
}

_SCHEMAS = {
    "store_product_sums": "store_id long, product_id long, sale decimal(38,2)",
    "supplier_day_sums": "supplier_id long, date_id int, sale decimal(38,2)",
    reports.STORE_ANALYSIS_VIEW: "store_id long, product_id long, store_total decimal(20,2)",
    reports.SUPPLIER_PERFORMANCE_VIEW: "supplier_id long, supplier_name string, sales_year int, sales_month int, monthly_sales decimal(20,2)",
}


def write_views(spark: SparkSession, load: LoadFolders, stored: dict[str, list[str]], warehouse: Warehouse) -> dict[str, list[str]]:
    """Write both results for a load and return their folders.

    ``warehouse`` holds the dimensions as of the load and its new sales only;
    ``stored`` names the folders of the sums so far, if any.
    """
    for table, keys in _SUMS.items():
        sales = warehouse.fact.select(*keys, F.col("sale").cast("decimal(38,2)").alias("sale"))
        sums = sales.groupBy(*keys).agg(F.sum("sale").alias("sale"))
        if table in stored:
            before = read_folders(spark, _SCHEMAS[table], load.root, stored[table])
            sums = before.unionByName(sums).groupBy(*keys).agg(F.sum("sale").alias("sale"))
        sums.write.parquet(load.path(table))
    for view, (table, report) in _VIEWS.items():
        sums = read_folders(spark, _SCHEMAS[table], load.root, [load.name(table)])
        report(warehouse.replace(fact=sums)).write.parquet(load.path(view))
    return {table: [load.name(table)] for table in _SCHEMAS}


def are_stored(tables: dict[str, list[str]]) -> bool:
    return all(table in tables for table in _SCHEMAS)


def store_views(spark: SparkSession, root: str) -> None:
    """Store both results for the warehouse at ``root``. From then on, merges in
    place keep them current."""
    before, load = release(spark, root), LoadFolders(root)
    tables = current_tables(spark, root)
    tables |= write_views(spark, load, {}, read_warehouse(spark, root))
    publish(spark, root, before, tables)


def read_view(spark: SparkSession, root: str, view: str, version: int | None = None) -> DataFrame:
    """A stored result, as of the last load or an earlier ``version``."""
    return read_folders(spark, _SCHEMAS[view], root, release(spark, root, version).tables[view])
