"""OLAP reports over the star warehouse.

Fixed-size dimensions (the calendar, stores, suppliers) are joined to fact
rows map-side, as broadcasts the optimizer picks by their size, before one
aggregation. Dimensions that grow with the data (products, customers) meet
the fact only after it has been reduced by its foreign keys with a partial,
map-side aggregate (eager aggregation), so even a catalogue or customer base
too large to broadcast is joined on reduced rows, never on the raw fact with
its hot keys. Joining a dimension that holds a key twice repeats the
(aggregated) row, which repeats its sum exactly as repeating each fact row
would, so results equal the row-level star join. Year-bounded reports also
put a ``date_id`` range on the fact scan, which Parquet pushes down (row
groups, or date partitions of a fact written by this library).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import is_weekend
from tillstar.functions.text import name_matches
from tillstar.operators.joins import bounded_broadcast
from tillstar.operators.ranking import top_k_per_group
from tillstar.sources.files import Warehouse
from tillstar.sources.schemas import MONEY, MONEY_TOTAL

STORE_ANALYSIS_VIEW = "store_analysis_vw"
SUPPLIER_PERFORMANCE_VIEW = "supplier_performance_vw"


def _total(col: str = "s", alias: str = "total_sales"):
    return F.sum(col).cast(MONEY_TOTAL).alias(alias)


def _date_parts(dates: DataFrame) -> DataFrame:
    d = F.col("order_date")
    return dates.select(
        "date_id",
        "order_date",
        F.year(d).alias("sales_year"),
        F.quarter(d).alias("sales_quarter"),
        F.month(d).alias("sales_month"),
    )


def dates_of_year(dates: DataFrame, year: int) -> DataFrame:
    return _date_parts(dates).where(F.col("sales_year") == year)


def fact_within(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows restricted to the date_id range of ``dates`` (a pushed-down filter).

    The range is read from the (small) date rows, not assumed from the year,
    so a calendar whose keys disagree with its dates still gives exact results;
    the inner join with ``dates`` that follows does the exact filtering.
    """
    lo, hi = dates.agg(F.min("date_id"), F.max("date_id")).first()
    if lo is None:
        return fact.where(F.lit(False))
    return fact.where(F.col("date_id").between(lo, hi))


def _fact_sums(fact: DataFrame, keys: list[str]) -> DataFrame:
    return fact.groupBy(*keys).agg(F.sum("sale").alias("s"))


# --- Q1, Q9: supplier sales -------------------------------------------------

def _supplier_months(wh: Warehouse, with_quarter: bool) -> DataFrame:
    f = wh.fact.select("date_id", "supplier_id", F.col("sale").alias("s"))
    j = f.join(_date_parts(wh.date), "date_id").join(wh.supplier, "supplier_id")
    keys = ["supplier_id", "supplier_name", "sales_year"]
    keys += ["sales_quarter", "sales_month"] if with_quarter else ["sales_month"]
    return j.groupBy(*keys).agg(F.sum("s").alias("s"))


def supplier_sales_rollup(wh: Warehouse) -> DataFrame:
    """Sales by supplier, year, quarter and month with all six rollup levels."""
    fine = _supplier_months(wh, with_quarter=True)
    return fine.rollup("supplier_id", "supplier_name", "sales_year", "sales_quarter", "sales_month").agg(
        _total()
    )


def supplier_performance_view(wh: Warehouse) -> DataFrame:
    """Monthly sales per supplier by year and month."""
    months = _supplier_months(wh, with_quarter=False)
    return months.select(
        "supplier_id",
        "supplier_name",
        "sales_year",
        "sales_month",
        F.col("s").cast(MONEY_TOTAL).alias("monthly_sales"),
    )


# --- Q2: supplier product rollup ---------------------------------------------

def _supplier_products(wh: Warehouse, fact: DataFrame, dates: DataFrame, suppliers: DataFrame) -> DataFrame:
    periods = [c for c in dates.columns if c != "date_id"]
    f = _fact_sums(fact.join(dates, "date_id").join(suppliers, "supplier_id"), ["product_id", *suppliers.columns, *periods])
    return f.join(wh.product.select("product_id", "product_name"), "product_id")


def supplier_product_rollup(wh: Warehouse, supplier_name: str = "DJI", year: int = 2019) -> DataFrame:
    """Monthly sales per product of one supplier and year, with product subtotals."""
    dates = dates_of_year(wh.date, year).select("date_id", "sales_month")
    suppliers = wh.supplier.where(name_matches(F.col("supplier_name"), supplier_name)).select("supplier_id")
    j = _supplier_products(wh, fact_within(wh.fact, dates), dates, suppliers)
    fine = j.groupBy("product_id", "product_name", "sales_month").agg(F.sum("s").alias("s"))
    rolled = fine.rollup("product_id", "product_name", "sales_month").agg(_total())
    return rolled.where(F.col("product_id").isNotNull()).orderBy(
        F.col("product_id").asc_nulls_first(), F.col("sales_month").asc_nulls_first()
    )


def supplier_product_rollup_all(wh: Warehouse) -> DataFrame:
    """The supplier product rollup for every supplier and year at once."""
    dates = _date_parts(wh.date).select("date_id", "sales_year", "sales_month")
    j = _supplier_products(wh, wh.fact, dates, wh.supplier)
    base = ["supplier_id", "supplier_name", "sales_year", "product_id"]
    fine = j.groupBy(*base, "product_name", "sales_month").agg(F.sum("s").alias("s"))
    sets = [base + ["product_name", "sales_month"], base + ["product_name"], base]
    return fine.groupingSets(sets, *base, "product_name", "sales_month").agg(_total()).select(
        "supplier_id", "supplier_name", "sales_year", "product_id", "product_name", "sales_month", "total_sales"
    )


# --- Q3: weekend products --------------------------------------------------------

def _weekend_counts(wh: Warehouse, by_year: bool) -> DataFrame:
    weekend = _date_parts(wh.date).where(is_weekend(F.col("order_date"))).select("date_id", "sales_year")
    year = ["sales_year"] if by_year else []
    f = wh.fact.join(weekend, "date_id").groupBy(*year, "product_id").agg(F.count(F.lit(1)).alias("c"))
    j = f.join(wh.product.select("product_id", "product_name"), "product_id")
    return j.groupBy(*year, "product_id", "product_name").agg(F.sum("c").cast("long").alias("weekend_sales_count"))


def _weekend_order():
    return [
        F.col("weekend_sales_count").desc(),
        F.col("product_id").asc(),
        F.col("product_name").asc_nulls_first(),
    ]


def top_weekend_products(wh: Warehouse, k: int = 5) -> DataFrame:
    """The k products with the most Saturday and Sunday fact rows, all years."""
    return _weekend_counts(wh, by_year=False).orderBy(*_weekend_order()).limit(k)


def top_weekend_products_by_year(wh: Warehouse, k: int = 5) -> DataFrame:
    """The k products with the most weekend fact rows within every year."""
    ranked = top_k_per_group(_weekend_counts(wh, by_year=True), ["sales_year"], _weekend_order(), k)
    return ranked.select("sales_year", F.col("rank").cast("int"), "product_id", "product_name", "weekend_sales_count")


# --- Q4: quarterly pivot ---------------------------------------------------------

def _quarter_pivot(j: DataFrame, keys: list[str]) -> DataFrame:
    zero = F.lit(0).cast(MONEY)
    quarters = [
        F.sum(F.when(F.col("sales_quarter") == q, F.col("s")).otherwise(zero)).cast(MONEY_TOTAL).alias(f"Q{q}_sales")
        for q in (1, 2, 3, 4)
    ]
    return j.groupBy(*keys).agg(*quarters, _total(alias="total_yearly_sales"))


def _product_quarters(wh: Warehouse, fact: DataFrame, dates: DataFrame) -> DataFrame:
    periods = [c for c in dates.columns if c != "date_id"]
    f = _fact_sums(fact.join(dates, "date_id"), ["product_id", *periods])
    return f.join(wh.product.select("product_id", "product_name"), "product_id")


def quarterly_product_sales(wh: Warehouse, year: int = 2019) -> DataFrame:
    """One year's sales per product in four quarter columns and a total."""
    dates = dates_of_year(wh.date, year).select("date_id", "sales_quarter")
    j = _product_quarters(wh, fact_within(wh.fact, dates), dates)
    return _quarter_pivot(j, ["product_id", "product_name"]).orderBy(F.col("product_id").asc_nulls_first())


def quarterly_product_sales_all_years(wh: Warehouse) -> DataFrame:
    """The quarterly product pivot for every year."""
    dates = _date_parts(wh.date).select("date_id", "sales_year", "sales_quarter")
    j = _product_quarters(wh, wh.fact, dates)
    return _quarter_pivot(j, ["sales_year", "product_id", "product_name"])


# --- Q5: outliers ----------------------------------------------------------------

def sales_outliers(wh: Warehouse, factor: Decimal | str | float = Decimal("1.5")) -> DataFrame:
    """Fact rows whose sale is strictly above ``factor`` times their product's mean.

    The mean is a per-product aggregate joined back (broadcast when the
    catalogue fits) instead of a window partitioned by product, so a product
    holding a tenth of all rows is not computed by one task.
    """
    factor = Decimal(str(factor))
    dates = wh.date.select("date_id", "order_date")
    products = wh.product.select("product_id", "product_name")
    # A product stored twice repeats all of its rows alike, which leaves its
    # mean (and the comparison) unchanged, so the statistics need only the
    # calendar join, whose repeated days do weigh individual rows.
    stats = (
        wh.fact.where(F.col("sale").isNotNull())
        .select("product_id", "date_id", "sale")
        .join(dates.select("date_id"), "date_id")
        .groupBy("product_id")
        .agg(F.sum("sale").alias("_sum"), F.count("sale").alias("_n"))
    )
    rows = wh.fact.join(dates, "date_id").join(products, "product_id").join(bounded_broadcast(stats), "product_id")
    outliers = rows.where(F.col("sale") * F.col("_n") > F.lit(factor) * F.col("_sum"))
    return outliers.select(
        "product_id",
        "product_name",
        "order_date",
        F.col("sale").alias("daily_sale"),
        F.round(F.col("_sum") / F.col("_n"), 6).cast("decimal(14,6)").alias("avg_daily_sale"),
    ).orderBy(F.col("product_id").asc_nulls_first(), F.col("order_date").asc_nulls_first())


# --- Q6: store analysis ------------------------------------------------------------

def store_analysis_view(wh: Warehouse) -> DataFrame:
    """Total sales per store and product (no date join: undated rows count)."""
    f = _fact_sums(wh.fact, ["store_id", "product_id"])
    j = f.join(wh.store.select("store_id"), "store_id").join(wh.product.select("product_id"), "product_id")
    return j.groupBy("store_id", "product_id").agg(_total(alias="store_total"))


# --- Q7: store product months --------------------------------------------------------

def _store_product_months(fact: DataFrame, wh: Warehouse, stores: DataFrame, products: DataFrame) -> DataFrame:
    months = _date_parts(wh.date).select("date_id", "sales_month")
    f = _fact_sums(fact.join(months, "date_id"), ["store_id", "product_id", "sales_month"])
    j = f.join(stores, "store_id").join(products, "product_id")
    return j.groupBy("store_id", "product_id", "sales_month").agg(_total(alias="store_product_monthly_sales"))


def store_product_monthly_sales(wh: Warehouse, store_name: str = "Tech Haven", product_id: int = 101) -> DataFrame:
    """Monthly sales of one product in one named store, months merged across years."""
    stores = wh.store.where(name_matches(F.col("store_name"), store_name)).select("store_id")
    products = wh.product.where(F.col("product_id") == product_id).select("product_id")
    fact = wh.fact.where(F.col("product_id") == product_id)
    return _store_product_months(fact, wh, stores, products).orderBy(F.col("sales_month").asc_nulls_first())


def store_product_monthly_all(wh: Warehouse) -> DataFrame:
    """Monthly sales of every store and product pair, months merged across years."""
    return _store_product_months(
        wh.fact, wh, wh.store.select("store_id"), wh.product.select("product_id")
    )


# --- Q10: top customers -----------------------------------------------------------------

def _customer_order():
    return [
        F.col("total_sales").desc_nulls_last(),
        F.col("unique_products_purchased").desc(),
        F.col("customer_id").asc(),
        F.col("customer_name").asc_nulls_first(),
    ]


def _customer_totals(wh: Warehouse, fact: DataFrame, dates: DataFrame, by_year: bool) -> DataFrame:
    """Per (year,) customer and name: distinct products and total sales.

    The fact is reduced to (customer, product) pairs before it meets the
    customer dimension, which grows with the data and is never broadcast
    by force; the walk-in account is reduced map-side like any other.
    """
    year = ["sales_year"] if by_year else []
    f = fact.select("date_id", "customer_id", "product_id", "sale")
    pairs = f.join(dates, "date_id").groupBy(*year, "customer_id", "product_id").agg(F.sum("sale").alias("s"))
    per_customer = pairs.groupBy(*year, "customer_id").agg(
        F.count("product_id").alias("unique_products_purchased"), F.sum("s").alias("s")
    )
    named = per_customer.join(wh.customer.select("customer_id", "customer_name"), "customer_id")
    return named.groupBy(*year, "customer_id", "customer_name").agg(
        F.max("unique_products_purchased").alias("unique_products_purchased"), _total()
    )


def top_customers(wh: Warehouse, year: int = 2019, k: int = 5) -> DataFrame:
    """The k best customers of one year by sales, then by distinct products."""
    dates = dates_of_year(wh.date, year).select("date_id")
    totals = _customer_totals(wh, fact_within(wh.fact, dates), dates, by_year=False)
    return totals.orderBy(*_customer_order()).limit(k).select(
        "customer_id", "customer_name", "unique_products_purchased", "total_sales"
    )


def top_customers_by_year(wh: Warehouse, k: int = 5) -> DataFrame:
    """The k best customers of every year, ranked as in the one-year report."""
    dates = _date_parts(wh.date).select("date_id", "sales_year")
    totals = _customer_totals(wh, wh.fact, dates, by_year=True)
    ranked = top_k_per_group(totals, ["sales_year"], _customer_order(), k)
    return ranked.select(
        "sales_year",
        F.col("rank").cast("int"),
        "customer_id",
        "customer_name",
        "unique_products_purchased",
        "total_sales",
    )


# --- other warehouse reports ------------------------------------------------------------

def daily_sales(wh: Warehouse) -> DataFrame:
    """Fact rows and total sales per calendar day, with the weekday."""
    f = wh.fact.groupBy("date_id").agg(F.count(F.lit(1)).alias("c"), F.sum("sale").alias("s"))
    j = f.join(wh.date.select("date_id", "order_date", "day_of_week"), "date_id")
    return j.groupBy("date_id", "order_date", "day_of_week").agg(
        F.sum("c").cast("long").alias("fact_rows"), _total()
    )


def star_join(wh: Warehouse) -> DataFrame:
    """The fact joined to its five descriptive dimensions, one wide row per match."""
    j = (
        wh.fact.join(wh.date.select("date_id", "order_date", "year", "month", "day_of_week"), "date_id")
        .join(wh.customer.select("customer_id", "customer_name", "gender"), "customer_id")
        .join(wh.product.select("product_id", "product_name", "product_price"), "product_id")
        .join(wh.store.select("store_id", "store_name"), "store_id")
        .join(wh.supplier.select("supplier_id", "supplier_name"), "supplier_id")
    )
    return j.select(
        "transaction_id", "date_id", "order_id", "customer_id", "product_id", "store_id", "supplier_id", "sale",
        "order_date", "year", "month", "day_of_week", "customer_name", "gender", "product_name",
        "product_price", "store_name", "supplier_name",
    )


def approx_distinct_customers_monthly(wh: Warehouse, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per supplier and month (HyperLogLog sketches).

    The DataSketches HLL sketch keeps exact coupons while a group is small and
    switches to 2^``lg_config_k`` registers as it grows (about 0.8 % relative
    standard error at 14), so small and large groups both stay well within a
    5 % error. Sketches merge across partitions, so groups are reduced map-side.
    """
    j = wh.fact.join(_date_parts(wh.date), "date_id").join(wh.supplier.select("supplier_id"), "supplier_id")
    return j.groupBy("supplier_id", "sales_year", "sales_month").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("double").alias("approx_customers"),
    )


def approx_sale_quantiles_by_product(wh: Warehouse, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of sale per product.

    Quantile summaries merge across partitions, so a hot product is sketched
    map-side; ``accuracy`` 1000 bounds the rank error at 0.1 % of the rows.
    """
    q = (
        wh.fact.where(F.col("sale").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.percentile_approx("sale", [0.5, 0.9], accuracy).alias("_q"),
        )
    )
    return q.select(
        "product_id",
        "fact_rows",
        F.col("_q")[0].cast(MONEY).alias("median_sale"),
        F.col("_q")[1].cast(MONEY).alias("p90_sale"),
    )


def register_views(wh: Warehouse) -> dict[str, DataFrame]:
    """Register the two named report views as temporary views; returns them."""
    views = {
        STORE_ANALYSIS_VIEW: store_analysis_view(wh),
        SUPPLIER_PERFORMANCE_VIEW: supplier_performance_view(wh),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
