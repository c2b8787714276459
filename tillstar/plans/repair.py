"""Rewrite a warehouse so that all its keys hold, without losing a sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import calendar_columns
from tillstar.sources.files import Warehouse, read_warehouse, table_path, write_warehouse
from tillstar.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS

CONFLICTS = "conflicting_sales"


def split_sales(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row for each transaction_id whose rows are equal, and all rows of those
    that have none or different ones."""
    row = F.struct(*fact.columns)
    by_id = fact.groupBy("transaction_id").agg(F.min(row).alias("least"), F.max(row).alias("most"))
    sound = F.col("least").eqNullSafe(F.col("most")) & F.col("transaction_id").isNotNull()
    conflicting = by_id.where(~sound).select(F.col("transaction_id").alias("id"))
    conflicts = fact.join(conflicting, F.col("transaction_id").eqNullSafe(F.col("id")), "left_semi")
    return by_id.where(sound).select("least.*"), conflicts


def complete_dimension(dimension: DataFrame, key: str, used: DataFrame) -> DataFrame:
    """One stored row for each key, whole, and a new one for each ``used`` key that
    is missing. New days get their calendar values, other columns are NULL."""
    row = F.struct(*dimension.columns)
    kept = dimension.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(row).alias("row")).select("row.*")
    missing = used.where(F.col(key).isNotNull()).select(key).distinct().join(kept, key, "left_anti")
    if key == "date_id":
        in_range = F.col(key).between(10000101, 99991231)
        day = F.when(in_range, F.try_to_timestamp(F.col(key).cast("string"), F.lit("yyyyMMdd"))).cast("date")
        missing = missing.select(F.col(key).alias("missing"), *calendar_columns(day)).withColumn(key, F.col("missing"))
    return kept.unionByName(missing.select([c for c in missing.columns if c in dimension.columns]), allowMissingColumns=True)


def repair_warehouse(spark: SparkSession, root: str, out: str) -> Warehouse:
    """Write the warehouse at ``root`` to ``out`` with valid primary and foreign keys.

    Sales whose rows disagree go to a table of their own, since nothing says which
    is right; all others stay as they are. Repairing the result changes nothing.
    """
    stored = read_warehouse(spark, root)
    fact, conflicts = split_sales(stored.fact)
    conflicts.write.parquet(table_path(out, CONFLICTS))
    tables = {
        f"{key.removesuffix('_id')}": complete_dimension(stored.tables()[name], PRIMARY_KEYS[name], fact)
        for key, name in FOREIGN_KEYS.items()
    }
    write_warehouse(Warehouse(fact=fact, **tables), out)
    return read_warehouse(spark, out)
