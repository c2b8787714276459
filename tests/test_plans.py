"""Physical plans: JVM-side operators only, and year filters reach the fact scan."""

import contextlib
import io
import os

import pytest

from tillstar.plans import jobs

BATCH_JOBS = [
    "clean_transactions", "clean_master_prices", "master_lookup", "enrich_transactions",
    "unmatched_transactions", "total_sale", "enriched_preview", "transaction_quarantine",
    "load_reconciliation", "master_conflicts", "dim_order", "dim_customer", "dim_product", "dim_store",
    "dim_supplier", "dim_date", "fact_sales", "dimension_name_conflicts", "customer_attribute_changes",
    "repeated_transactions", "pending_by_product", "late_arrivals_by_year", "check_primary_keys",
    "check_foreign_keys", "check_domains", "check_warehouse_domains", "check_date_dimension", "daily_sales",
    "supplier_product_rollup_all", "quarterly_product_sales_all_years", "top_customers_by_year",
    "top_weekend_products_by_year", "store_product_monthly_all", "approx_distinct_customers_monthly",
    "approx_sale_quantiles_by_product", "supplier_sales_rollup", "supplier_product_rollup",
    "top_weekend_products", "quarterly_product_sales", "sales_outliers", "store_analysis_view",
    "store_product_monthly_sales", "supplier_performance_view", "top_customers", "star_join",
    "merge_customer_dimension", "merge_product_dimension", "extend_date_dimension",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_or_cross_products(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01")))
    for op in FORBIDDEN:
        assert op not in plan, op


@pytest.mark.parametrize("name", ["top_customers", "quarterly_product_sales", "supplier_product_rollup"])
def test_year_filter_reaches_fact_scan(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01")))
    assert "GreaterThanOrEqual(date_id,20190101)" in plan
    assert "LessThanOrEqual(date_id,20191231)" in plan


def test_fact_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_text(jobs.store_analysis_view(spark, os.path.join(data_dir, "sf0.01")))
    fact_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "sale:decimal" in line]
    assert fact_scans and all("transaction_id" not in line and "customer_id" not in line for line in fact_scans)
