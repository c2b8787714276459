"""File readers and writers for the ETL inputs and the star warehouse.

A warehouse is a folder holding one ``<table>.parquet`` entry per table (a
file or a folder of part files). The fact is stored partitioned by
``date_id``, so date-bounded reports read only the partitions they need.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.sources.releases import Release, release
from tillstar.sources.schemas import (
    MASTER_SCHEMA,
    TRANSACTION_SCHEMA,
    WAREHOUSE_SCHEMAS,
)

FEED_TABLE = "transaction_feed"
MASTER_TABLE = "product_master"


def _in_file_order(schema: T.StructType, header: list[str]) -> T.StructType:
    """``schema`` in the order of a file's header; columns it lacks stay text."""
    missing = set(schema.names) - set(header)
    if missing:
        raise ValueError(f"the CSV header lacks {', '.join(sorted(missing))}")
    return T.StructType([schema[name] if name in schema.names else T.StructField(name, T.StringType()) for name in header])


def csv_format(spark: SparkSession, schema: T.StructType, path: str, options: dict[str, str]) -> tuple[T.StructType, dict[str, str]]:
    """Schema and options that read the CSV files at ``path`` by their header.

    Text is kept as sent, quotes are doubled inside quoted fields, which may hold
    line breaks. A field that does not fit its type becomes NULL and the row
    stays. Pass nullValue when the files mark NULL explicitly (CSV cannot tell an
    empty text from NULL otherwise).
    """
    csv = {
        "header": "true",
        "mode": "PERMISSIVE",
        "escape": '"',
        "multiLine": "true",
        "enforceSchema": "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **options,
    }
    if csv["header"] == "true":
        schema = _in_file_order(schema, spark.read.options(**csv).csv(path).columns)
    return schema, csv


def _read(spark: SparkSession, schema, path: str, fmt: str, options: dict[str, str]) -> DataFrame:
    if fmt == "csv":
        schema, options = csv_format(spark, schema, path, options)
    return spark.read.schema(schema).options(**options).format(fmt).load(path)


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The raw transaction feed in its eight declared columns."""
    return _read(spark, TRANSACTION_SCHEMA, path, fmt, options).select(*TRANSACTION_SCHEMA.names)


def read_master(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The raw product master data in its eight declared columns."""
    return _read(spark, MASTER_SCHEMA, path, fmt, options).select(*MASTER_SCHEMA.names)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The feed and master data stored under ``root``."""
    return (
        read_transactions(spark, table_path(root, FEED_TABLE)),
        read_master(spark, table_path(root, MASTER_TABLE)),
    )


@dataclass(frozen=True)
class Warehouse:
    """The seven star tables as DataFrames."""

    date: DataFrame
    order: DataFrame
    customer: DataFrame
    product: DataFrame
    store: DataFrame
    supplier: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Table name -> DataFrame, dimensions first."""
        return {
            "date_dimension": self.date,
            "order_dimension": self.order,
            "customer_dimension": self.customer,
            "product_dimension": self.product,
            "store_dimension": self.store,
            "supplier_dimension": self.supplier,
            "sales_fact": self.fact,
        }

    def replace(self, **tables: DataFrame) -> "Warehouse":
        values = {**self.__dict__, **tables}
        return Warehouse(**values)


def as_warehouse(tables: dict[str, DataFrame]) -> Warehouse:
    """The star tables from a mapping of table name to DataFrame."""
    return Warehouse(
        date=tables["date_dimension"],
        order=tables["order_dimension"],
        customer=tables["customer_dimension"],
        product=tables["product_dimension"],
        store=tables["store_dimension"],
        supplier=tables["supplier_dimension"],
        fact=tables["sales_fact"],
    )


def read_folders(spark: SparkSession, schema: T.StructType | str, root: str, folders: list[str]) -> DataFrame:
    """The rows of a table's ``folders`` below ``root``, those of loads in one scan."""
    root, names = root.rstrip("/"), spark.createDataFrame([], schema).columns
    loads = [name for name in folders if name.startswith("tables/")]
    parts = [spark.read.schema(schema).parquet(f"{root}/{name}") for name in folders if name not in loads]
    if loads:
        base = f"{root}/{loads[0].rpartition('/')[0]}"
        parts.append(spark.read.schema(schema).option("basePath", base).parquet(*[f"{root}/{name}" for name in loads]))
    return reduce(DataFrame.unionByName, [part.select(*names) for part in parts])


def read_table(spark: SparkSession, root: str, name: str, version: Release | None = None) -> DataFrame:
    """One warehouse table with its declared schema (partition folders included)."""
    schema = WAREHOUSE_SCHEMAS[name]
    if version:
        return read_folders(spark, schema, root, version.tables[name])
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.names)


def read_warehouse(spark: SparkSession, root: str, version: int | None = None) -> Warehouse:
    """The tables in ``root``, as of the last load or an earlier ``version``."""
    as_of = release(spark, root, version)
    return as_warehouse({name: read_table(spark, root, name, as_of) for name in WAREHOUSE_SCHEMAS})


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast and order columns to a warehouse table's declared schema."""
    schema = WAREHOUSE_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, root: str, name: str) -> None:
    """Replace one warehouse table; the fact is partitioned by date_id."""
    out, path = conform(df, name), table_path(root, name)
    if name == "sales_fact":
        cluster_by_date(out).write.mode("overwrite").partitionBy("date_id").parquet(path)
    else:
        out.write.mode("overwrite").parquet(path)


def write_load_table(df: DataFrame, name: str, path: str) -> None:
    """Write one load's rows of a warehouse table into a new folder.

    A load brings few sales for each of many days, so a folder for each day would
    hold tiny files. Sales are sorted by day instead, which lets Parquet skip the
    pages of other days.
    """
    out = conform(df, name)
    if name == "sales_fact":
        out = cluster_by_date(out).sortWithinPartitions("date_id")
    out.write.parquet(path)


def cluster_by_date(fact: DataFrame) -> DataFrame:
    """Rebalance fact rows by date_id before a date-partitioned write.

    Adaptive execution sizes the write tasks: small days are coalesced into
    one task (few files per day) and a very busy day is split over several
    tasks, without a separate sampling pass.
    """
    return fact.hint("rebalance", "date_id")


def write_concurrently(writes: list[Callable[[], None]]) -> None:
    """Run independent writes as concurrent Spark jobs and wait for all of them.

    Small tables leave most cores idle when written one after another; the
    scheduler interleaves their tasks instead. The first failure is raised.
    """
    if not writes:
        return
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()


def write_warehouse(wh: Warehouse, root: str) -> None:
    """Write all seven tables, the dimensions (concurrently) before the fact,
    each replaced whole."""
    tables = wh.tables()
    fact = tables.pop("sales_fact")
    write_concurrently([lambda n=name, d=df: write_table(d, root, n) for name, df in tables.items()])
    write_table(fact, root, "sales_fact")
