"""Constraint checks that file storage does not enforce.

Each check returns the violations as rows; an empty result means the
constraint holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import calendar_columns
from tillstar.operators.dimensions import calendar_for_dates
from tillstar.sources.schemas import FOREIGN_KEYS, MONEY_LIMIT, PRIMARY_KEYS, TEXT_LIMITS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL or repeated primary keys, one row per table and key value."""
    found = []
    for name, key in PRIMARY_KEYS.items():
        counts = tables[name].groupBy(F.col(key).cast("long").alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        found.append(
            counts.where(F.col("key_value").isNull() | (F.col("rows") > 1)).select(
                F.lit(name).alias("table_name"), "key_value", "rows"
            )
        )
    return _union(found)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL fact foreign keys without a row in their dimension.

    The six key columns are stacked and counted in one scan of the fact (with a
    map-side partial count); only the counted (column, value) pairs are then
    matched against the dimension keys.
    """
    fact = tables["sales_fact"]
    stacked = fact.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(col).alias("fk_column"), F.col(col).cast("long").alias("key_value"))
                    for col in FOREIGN_KEYS
                ]
            )
        ).alias("_k")
    ).select("_k.*")
    counts = (
        stacked.where(F.col("key_value").isNotNull())
        .groupBy("fk_column", "key_value")
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    known = _union(
        [
            tables[dim].select(F.lit(col).alias("fk_column"), F.col(PRIMARY_KEYS[dim]).cast("long").alias("key_value"))
            for col, dim in FOREIGN_KEYS.items()
        ]
    ).distinct().withColumn("_known", F.lit(True))
    # An outer join keeps the counting below it: an anti join would be pushed
    # under the aggregate and probe every stacked fact row.
    found = counts.join(known, ["fk_column", "key_value"], "left")
    return found.where(F.col("_known").isNull()).drop("_known")


def text_violations(tables: dict[str, DataFrame], distinct: bool = False) -> DataFrame:
    """Names over 255 characters and genders over 10, per dimension row."""
    found = []
    for table, column, key, limit in TEXT_LIMITS:
        length = F.length(F.col(column))
        found.append(
            tables[table]
            .where(length > limit)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(key).cast("long").alias("key_value"),
                F.col(column).alias("value"),
                length.cast("int").alias("length"),
            )
        )
    out = _union(found)
    return out.distinct() if distinct else out


def sale_violations(fact_with_exact: DataFrame) -> DataFrame:
    """Fact rows whose exact quantity x price does not fit decimal(10,2)."""
    exact = F.col("_exact_sale")
    limit = F.lit(MONEY_LIMIT).cast("decimal(10,2)")
    return fact_with_exact.where((exact > limit) | (exact < -limit)).select(
        F.lit("sales_fact").alias("table_name"),
        F.lit("sale").alias("column_name"),
        F.col("transaction_id").alias("key_value"),
        exact.cast("string").alias("value"),
        F.lit(None).cast("int").alias("length"),
    )


def check_date_dimension(dates: DataFrame) -> DataFrame:
    """Calendar rows whose attributes disagree with their date, and missing days."""
    expected = dates.select(
        "*", *[c.alias(f"_expected_{name}") for c, name in zip(calendar_columns(F.col("order_date")), _CALENDAR)]
    )
    agree = reduce(
        lambda a, b: a & b,
        [F.col(name).eqNullSafe(F.col(f"_expected_{name}")) for name in _CALENDAR if name != "order_date"],
    )
    wrong = expected.where(~agree).select("date_id", F.lit("attributes").alias("problem")).distinct()
    present = dates.select("order_date").where(F.col("order_date").isNotNull()).distinct()
    missing = (
        calendar_for_dates(dates)
        .join(present, "order_date", "left_anti")
        .select("date_id", F.lit("missing_day").alias("problem"))
    )
    return wrong.unionByName(missing)


# The calendar columns, in the order calendar_columns() derives them.
_CALENDAR = ["date_id", "order_date", "year", "month", "day", "day_of_week", "day_of_month", "day_of_year"]
