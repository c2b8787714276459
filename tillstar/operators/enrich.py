"""Enrichment of transaction lines with one chosen master row per product.

The feed is the large side. Master data is reduced to one row per product
with a partial (map-side) aggregate, then broadcast behind a size check, so
the feed is never shuffled for enrichment while the catalogue fits; a hot
product (one holding a large share of all lines) costs nothing extra then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.cleanse import CLEAN_TRANSACTION_COLUMNS
from tillstar.operators.joins import bounded_broadcast, fits_broadcast
from tillstar.sources.schemas import MONEY

MASTER_ATTRIBUTES = [
    "product_name",
    "price",
    "price_valid",
    "supplier_id",
    "supplier_name",
    "store_id",
    "store_name",
]

ENRICHED_COLUMNS = CLEAN_TRANSACTION_COLUMNS + MASTER_ATTRIBUTES + ["sale"]

# Preference among a product's master rows, best first; NULLs last in each.
_CHOICE_ORDER = ["supplier_id", "store_id", "price", "product_name", "supplier_name", "store_name"]


def choice_key() -> Column:
    fields: list[Column] = [(~F.col("price_valid")).alias("_invalid")]
    for name in _CHOICE_ORDER:
        fields.append(F.col(name).isNull().alias(f"_{name}_null"))
        fields.append(F.col(name).alias(name))
    fields.append(F.col("price_valid").alias("price_valid"))
    return F.struct(*fields)


def choose_master(clean_master: DataFrame) -> DataFrame:
    """One master row per product_id: valid price first, then the lowest
    (supplier_id, store_id, price, product_name, supplier_name, store_name),
    NULLs last. ``loaded_at`` plays no part."""
    best = clean_master.groupBy("product_id").agg(F.min(choice_key()).alias("_m"))
    return best.select("product_id", *[F.col(f"_m.{c}").alias(c) for c in MASTER_ATTRIBUTES])


def exact_sale(quantity: Column, price: Column) -> Column:
    """quantity x price, exact (decimal(21,2)); NULL when quantity is NULL."""
    return quantity.cast("decimal(10,0)") * price


def fitted_sale(exact: Column) -> Column:
    """The exact sale as decimal(10,2), NULL when it does not fit."""
    return exact.try_cast(MONEY)


def small_side(df: DataFrame, small: bool | None) -> DataFrame:
    """``df`` marked for broadcast when known to be small; counted when unknown."""
    if small is None:
        return bounded_broadcast(df)
    return F.broadcast(df) if small else df


def attach_master(clean_tx: DataFrame, chosen: DataFrame, how: str = "inner", small: bool | None = None) -> DataFrame:
    """Join cleaned lines to chosen master rows; keeps the exact product as ``_exact_sale``.

    ``how="left"`` keeps unmatched lines with NULL master columns and
    ``_matched = false``. ``small`` says whether ``chosen`` is known to fit a
    broadcast (for instance because master data has no more rows than the
    bound); when None its rows are counted.
    """
    right = chosen.withColumn("_matched", F.lit(True))
    joined = clean_tx.join(small_side(right, small), "product_id", how)
    joined = joined.withColumn("_exact_sale", exact_sale(F.col("quantity"), F.col("price")))
    if how == "left":
        joined = joined.withColumn("_matched", F.coalesce(F.col("_matched"), F.lit(False)))
    return joined


def enrich(clean_tx: DataFrame, chosen: DataFrame, keep_exact: bool = False, small: bool | None = None) -> DataFrame:
    """Cleaned lines with their product's chosen master row and the sale."""
    joined = attach_master(clean_tx, chosen, small=small)
    cols = [F.col(c) for c in CLEAN_TRANSACTION_COLUMNS + MASTER_ATTRIBUTES]
    cols.append(fitted_sale(F.col("_exact_sale")).alias("sale"))
    if keep_exact:
        cols.append(F.col("_exact_sale"))
    return joined.select(*cols)


def unmatched(clean_tx: DataFrame, master: DataFrame) -> DataFrame:
    """Lines whose product_id is NULL or names no master row (of any load time)."""
    products = master.select("product_id").distinct()
    small = fits_broadcast(master)  # distinct products never outnumber master rows
    return clean_tx.join(small_side(products, small), "product_id", "left_anti").select(
        *CLEAN_TRANSACTION_COLUMNS
    )


def master_lookup(tx: DataFrame, master: DataFrame) -> DataFrame:
    """All master rows, repeats kept, of products that occur in the feed."""
    sold = tx.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return master.join(bounded_broadcast(sold), "product_id", "left_semi")


def total_sale(enriched: DataFrame) -> DataFrame:
    """Row count, NULL-sale count and exact total of the enriched lines."""
    return enriched.agg(
        F.count(F.lit(1)).alias("enriched_rows"),
        F.count(F.when(F.col("sale").isNull(), 1)).alias("null_sale_rows"),
        F.sum("sale").cast("decimal(20,2)").alias("total_sale"),
    )


def preview(enriched: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` enriched rows sorted by every column, NULLs first."""
    return enriched.orderBy(*[F.col(c).asc_nulls_first() for c in enriched.columns]).limit(n)
