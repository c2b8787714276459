"""Load a feed month by month and compare what each version of the warehouse reports."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans import etl
from tillstar.session import run_folder
from tillstar.sources.files import read_warehouse
from tillstar.sources.releases import release, versions
from tillstar.sources.schemas import MONEY_TOTAL

_DAY_IN_MICROS = 86_400_000_000


def arrival_month() -> Column:
    """First day of the month in which a line was received, in UTC whatever the session's time zone."""
    day = F.floor(F.unix_micros("received_at") / F.lit(_DAY_IN_MICROS)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def merge_by_month(spark: SparkSession, tx: DataFrame, master: DataFrame, root: str) -> None:
    """Merge ``tx`` into the warehouse at ``root`` one month of arrival at a time.

    Each month makes a version. A rerun goes on after the last month that was
    published; lines that arrive late for a published month need a merge of their own.

    Lines meet master data once, for all months together, and are staged by month.
    """
    done = {release(spark, root, version).notes.get("loaded_month") for version in versions(spark, root)}
    months = [row.month for row in tx.select(arrival_month().alias("month")).distinct().orderBy("month").collect()]
    months = [month for month in months if str(month) not in done]
    if not months:
        return
    load = etl.prepare_load(tx.where(arrival_month().isin(months)), master)
    by_month = load.lines.withColumn("arrival_month", arrival_month())
    staging = f"{run_folder(spark, 'months-staging')}/lines"
    by_month.write.partitionBy("arrival_month").parquet(staging)
    staged = spark.read.schema(by_month.schema).parquet(staging)
    for month in months:
        lines = staged.where(F.col("arrival_month") == F.lit(month)).drop("arrival_month")
        etl.merge_load(spark, root, replace(load, lines=lines), root, f"month {month}", loaded_month=str(month))


def monthly_sales_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows and totals per month of sale, as each version reports them.

    The fact of all versions is read once: sums per load and day are joined to the
    loads that a version holds, then to the calendar that it had.
    """
    releases = [release(spark, root, version) for version in versions(spark, root)]
    loads = spark.createDataFrame(
        [
            (r.version, r.notes.get("loaded_month"), folder.rpartition("load=")[2])
            for r in releases
            for folder in r.tables["sales_fact"]
        ],
        "version int, loaded_month string, load string",
    )
    calendars = reduce(
        DataFrame.unionByName,
        [
            read_warehouse(spark, root, r.version).date.select(F.lit(r.version).alias("version"), "date_id", "order_date")
            for r in releases
        ],
    )
    fact = spark.read.schema("sale decimal(10,2), load string, date_id int").parquet(f"{root.rstrip('/')}/tables/sales_fact")
    days = fact.groupBy("load", "date_id").agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("sale").alias("sales"))
    return (
        days.join(loads, "load")
        .join(calendars, ["version", "date_id"])
        .groupBy("version", F.col("loaded_month").cast("date").alias("loaded_month"), F.trunc("order_date", "month").alias("sales_month"))
        .agg(F.sum("fact_rows").alias("fact_rows"), F.sum("sales").cast(MONEY_TOTAL).alias("total_sales"))
    )
