"""Ready-to-run jobs, each taking a session and the folder holding the tables.

``root`` holds ``transaction_feed.parquet`` and ``product_master.parquet``
(the raw inputs) and, for warehouse jobs, the seven ``<table>.parquet``
warehouse tables. Jobs that write put their output in a fresh folder under
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import checks, cleanse, dimensions, enrich, quality
from tillstar.operators.fact import number_lines, sales_fact
from tillstar.operators.joins import fits_broadcast
from tillstar.operators.history import customer_history
from tillstar.plans import analysis, etl, repair, reports, stored_views, versions
from tillstar.scratch import Scratch
from tillstar.session import run_folder
from tillstar.sources.files import read_inputs, read_master, read_transactions, read_warehouse, table_path
from tillstar.streaming.retry import choice_versions


def _stored(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` into a folder of its own, so that results of earlier runs
    stay readable, and return it as read back."""
    return Scratch(spark, name).keep(table, name)


def _clean(spark: SparkSession, root: str):
    """Feed, master data, cleaned lines, chosen master rows, and whether those fit a broadcast.

    The chosen rows never outnumber master rows, so master's (cheap) row
    count bounds them without computing the choice twice.
    """
    tx, master = read_inputs(spark, root)
    clean_tx = cleanse.clean_transactions(tx)
    chosen = enrich.choose_master(cleanse.clean_master_prices(master))
    return tx, master, clean_tx, chosen, fits_broadcast(master)


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    _, _, clean_tx, chosen, small = _clean(spark, root)
    return enrich.enrich(clean_tx, chosen, small=small)


# --- inputs and cleansing ------------------------------------------------------------

def scan_transactions(spark: SparkSession, root: str) -> DataFrame:
    return read_transactions(spark, table_path(root, "transaction_feed"))


def scan_master_data(spark: SparkSession, root: str) -> DataFrame:
    return read_master(spark, table_path(root, "product_master"))


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    return cleanse.clean_transactions(scan_transactions(spark, root))


def clean_master_prices(spark: SparkSession, root: str) -> DataFrame:
    return cleanse.clean_master_prices(scan_master_data(spark, root))


def master_lookup(spark: SparkSession, root: str) -> DataFrame:
    tx, master = read_inputs(spark, root)
    return enrich.master_lookup(tx, master)


# --- enrichment --------------------------------------------------------------------------

def enrich_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root)


def unmatched_transactions(spark: SparkSession, root: str) -> DataFrame:
    _, master, clean_tx, _, _ = _clean(spark, root)
    return enrich.unmatched(clean_tx, master)


def total_sale(spark: SparkSession, root: str) -> DataFrame:
    return enrich.total_sale(_enriched(spark, root))


def enriched_preview(spark: SparkSession, root: str) -> DataFrame:
    return enrich.preview(_enriched(spark, root), 50)


def transaction_quarantine(spark: SparkSession, root: str) -> DataFrame:
    _, _, clean_tx, chosen, small = _clean(spark, root)
    return _stored(spark, quality.quarantine(clean_tx, chosen, small), "quarantine")


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    _, _, clean_tx, chosen, small = _clean(spark, root)
    return quality.reconciliation(clean_tx, chosen, small)


def master_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.master_conflicts(clean_master_prices(spark, root))


def pending_by_product(spark: SparkSession, root: str) -> DataFrame:
    return quality.pending_by_product(unmatched_transactions(spark, root))


def repeated_transactions(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_transactions(scan_transactions(spark, root))


def customer_attribute_changes(spark: SparkSession, root: str) -> DataFrame:
    return quality.customer_attribute_changes(clean_transactions(spark, root))


def late_arrivals_by_year(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrivals_by_year(_enriched(spark, root), 7)


def dimension_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.dimension_name_conflicts(scan_master_data(spark, root))


# --- dimensions and fact of a batch load -------------------------------------------------

def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar spanning the valid order dates of the feed's fact rows."""
    enriched = _enriched(spark, root)
    return dimensions.calendar_for_dates(enriched.where("order_id IS NOT NULL"))


def dim_order(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.order_dimension(scan_transactions(spark, root))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.customer_dimension(clean_transactions(spark, root))


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.product_dimension(enrich.choose_master(clean_master_prices(spark, root)))


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.store_dimension(scan_master_data(spark, root))


def dim_supplier(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.supplier_dimension(scan_master_data(spark, root))


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact. Lines without an order number can't have a key: they are
    left out and written as table ``fact_rejected``."""
    enriched = _enriched(spark, root)
    _stored(spark, enriched.where("order_id IS NULL"), "fact_rejected")
    return _stored(spark, sales_fact(enriched), "sales_fact")


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Text and money domain violations of the tables a batch load would write."""
    tx, master = read_inputs(spark, root)
    load = etl.prepare_load(tx, master)
    wh = etl.batch_warehouse(load)
    with_exact = number_lines(load.enriched)
    return checks.text_violations(wh.tables()).unionByName(checks.sale_violations(with_exact))


# --- whole loads ---------------------------------------------------------------------------

def warehouse_batch_load(spark: SparkSession, root: str) -> DataFrame:
    tx, master = read_inputs(spark, root)
    return etl.batch_load(spark, tx, master, run_folder(spark, "warehouse")).fact


def warehouse_round_trip(spark: SparkSession, root: str) -> DataFrame:
    tx, master = read_inputs(spark, root)
    _, back = etl.round_trip(spark, tx, master, run_folder(spark, "round-trip"))
    return back.fact


def warehouse_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    tx, master = read_inputs(spark, root)
    return etl.incremental_merge(spark, root, tx, master, run_folder(spark, "merged-warehouse")).fact


def warehouse_versions(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales as reported after each monthly load of the feed."""
    tx, master = read_inputs(spark, root)
    out = run_folder(spark, "warehouse-versions")
    etl.found_warehouse(spark, read_warehouse(spark, root), out)
    versions.merge_by_month(spark, tx, master, out)
    return versions.monthly_sales_by_version(spark, out)


def report_views_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stored store totals after the feed was merged, updated from its new sales only."""
    tx, master = read_inputs(spark, root)
    out = run_folder(spark, "stored-views")
    etl.found_warehouse(spark, read_warehouse(spark, root), out)
    stored_views.store_views(spark, out)
    etl.incremental_merge(spark, out, tx, master, out)
    return stored_views.read_view(spark, out, reports.STORE_ANALYSIS_VIEW)


def _merged(spark: SparkSession, root: str) -> etl.Merge:
    tx, master = read_inputs(spark, root)
    return etl.merge_warehouse(read_warehouse(spark, root), etl.prepare_load(tx, master))


def merge_customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, _merged(spark, root).warehouse.customer, "customer_dimension")


def merge_product_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, _merged(spark, root).warehouse.product, "product_dimension")


def merge_store_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _merged(spark, root).warehouse.store


def merge_supplier_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _merged(spark, root).warehouse.supplier


def merge_order_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _merged(spark, root).warehouse.order


def extend_date_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _merged(spark, root).warehouse.date


def refreshed_supplier_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.supplier_performance_view(_merged(spark, root).warehouse)


def refreshed_top_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers(_merged(spark, root).warehouse, 2019, 5)


# --- checks of an existing warehouse -----------------------------------------------------

def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_primary_keys(read_warehouse(spark, root).tables())


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_foreign_keys(read_warehouse(spark, root).tables())


def check_warehouse_domains(spark: SparkSession, root: str) -> DataFrame:
    return checks.text_violations(read_warehouse(spark, root).tables(), distinct=True)


def check_date_dimension(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_date_dimension(read_warehouse(spark, root).date)


# --- reports over an existing warehouse ------------------------------------------------------

def supplier_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.supplier_sales_rollup(read_warehouse(spark, root))


def supplier_product_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.supplier_product_rollup(read_warehouse(spark, root), "DJI", 2019)


def supplier_product_rollup_all(spark: SparkSession, root: str) -> DataFrame:
    return reports.supplier_product_rollup_all(read_warehouse(spark, root))


def top_weekend_products(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_weekend_products(read_warehouse(spark, root), 5)


def top_weekend_products_by_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_weekend_products_by_year(read_warehouse(spark, root), 5)


def quarterly_product_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.quarterly_product_sales(read_warehouse(spark, root), 2019)


def quarterly_product_sales_all_years(spark: SparkSession, root: str) -> DataFrame:
    return reports.quarterly_product_sales_all_years(read_warehouse(spark, root))


def sales_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_outliers(read_warehouse(spark, root), "1.5")


def store_analysis_view(spark: SparkSession, root: str) -> DataFrame:
    reports.register_views(read_warehouse(spark, root))
    return spark.table(reports.STORE_ANALYSIS_VIEW)


def supplier_performance_view(spark: SparkSession, root: str) -> DataFrame:
    reports.register_views(read_warehouse(spark, root))
    return spark.table(reports.SUPPLIER_PERFORMANCE_VIEW)


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Registers both views and returns the store analysis view."""
    reports.register_views(read_warehouse(spark, root))
    return spark.table(reports.STORE_ANALYSIS_VIEW)


def store_product_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_product_monthly_sales(read_warehouse(spark, root), "Tech Haven", 101)


def store_product_monthly_all(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_product_monthly_all(read_warehouse(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers(read_warehouse(spark, root), 2019, 5)


def top_customers_by_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers_by_year(read_warehouse(spark, root), 5)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_sales(read_warehouse(spark, root))


def star_join(spark: SparkSession, root: str) -> DataFrame:
    return reports.star_join(read_warehouse(spark, root))


def approx_distinct_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_customers_monthly(read_warehouse(spark, root))


def approx_sale_quantiles_by_product(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_sale_quantiles_by_product(read_warehouse(spark, root))


# --- analyses and repair -----------------------------------------------------------------

def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return analysis.products_bought_together(read_warehouse(spark, root).fact)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return analysis.customer_retention(read_warehouse(spark, root))


def customer_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    return customer_history(clean_transactions(spark, root))


def _master_versions(spark: SparkSession, root: str) -> DataFrame:
    updates = read_master(spark, table_path(root, "master_updates"))
    return choice_versions(scan_master_data(spark, root).unionByName(updates)).drop("first_loaded")


def stream_master_versions(spark: SparkSession, root: str) -> DataFrame:
    """The master row in force per product and load time, over both deliveries."""
    return _stored(spark, _master_versions(spark, root), "stream_master_versions")


def sales_by_price_period(spark: SparkSession, root: str) -> DataFrame:
    return analysis.sales_by_price_period(scan_transactions(spark, root), stream_master_versions(spark, root))


def warehouse_repair(spark: SparkSession, root: str) -> DataFrame:
    return repair.repair_warehouse(spark, root, run_folder(spark, "repaired-warehouse")).fact
