"""Warehouses merged into several times: earlier versions and stored results."""

import datetime as dt
import os

from tests.helpers import rows
from tillstar.plans import etl, reports, stored_views, versions
from tillstar.session import run_folder
from tillstar.sources import releases
from tillstar.sources.files import read_inputs, read_warehouse
from tillstar.sources.schemas import MASTER_SCHEMA, TRANSACTION_SCHEMA


def founded(spark, data_dir, name, purpose):
    root = os.path.join(data_dir, name)
    out = run_folder(spark, purpose)
    etl.found_warehouse(spark, read_warehouse(spark, root), out)
    return (*read_inputs(spark, root), out)


def test_stored_views_equal_a_full_recomputation_after_each_merge(spark, data_dir):
    tx, master, out = founded(spark, data_dir, "odd", "test-stored-views")
    stored_views.store_views(spark, out)
    # Half of the master data is still missing in the first merge, and the second is repeated.
    loads = [(tx.where("order_id % 2 = 0"), master.where("product_id % 2 = 0")), (tx, master), (tx, master)]
    seen = []
    for lines, known in loads:
        merged = etl.incremental_merge(spark, out, lines, known, out)
        for view, report in (
            (reports.STORE_ANALYSIS_VIEW, reports.store_analysis_view),
            (reports.SUPPLIER_PERFORMANCE_VIEW, reports.supplier_performance_view),
        ):
            stored = rows(stored_views.read_view(spark, out, view).collect())
            assert stored == rows(report(merged).collect())
            seen.append(stored)
    assert seen[0] != seen[2] == seen[4]
    assert seen[1] != seen[3] == seen[5]


def test_sales_count_once_their_store_is_known(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    (tx, master), whole = read_inputs(spark, root), read_warehouse(spark, root)
    store = whole.fact.join(whole.store, "store_id").join(whole.product, "product_id").first().store_id
    late = run_folder(spark, "test-late-store")
    etl.found_warehouse(spark, whole.replace(store=whole.store.where(f"store_id <> {store}")), late)
    stored_views.store_views(spark, late)
    assert stored_views.read_view(spark, late, reports.STORE_ANALYSIS_VIEW).where(f"store_id = {store}").count() == 0
    merged = etl.incremental_merge(spark, late, tx.limit(0), master, late)
    found = rows(stored_views.read_view(spark, late, reports.STORE_ANALYSIS_VIEW).where(f"store_id = {store}").collect())
    assert found == rows(reports.store_analysis_view(merged).where(f"store_id = {store}").collect()) != []


def test_each_month_makes_a_version_that_stays(spark, data_dir):
    tx, master, out = founded(spark, data_dir, "odd", "test-versions")
    lines = tx.where("received_at < '2020-03-01'")
    versions.merge_by_month(spark, lines.where("received_at < '2020-02-01'"), master, out)
    early = rows(versions.monthly_sales_by_version(spark, out).collect())
    versions.merge_by_month(spark, lines, master, out)
    assert releases.versions(spark, out) == [0, 1, 2]
    found = versions.monthly_sales_by_version(spark, out).collect()
    assert rows(row for row in found if row.version < 2) == early
    for number, month in enumerate([None, "2020-01-01", "2020-02-01"]):
        sales = {}
        for day in reports.daily_sales(read_warehouse(spark, out, number)).collect():
            count, total = sales.get(day.order_date.replace(day=1), (0, None))
            total = total if day.total_sales is None else day.total_sales + (total or 0)
            sales[day.order_date.replace(day=1)] = (count + day.fact_rows, total)
        mine = [row for row in found if row.version == number]
        assert {row.sales_month: (row.fact_rows, row.total_sales) for row in mine} == sales
        assert len(mine) == len(sales) and {row.loaded_month and str(row.loaded_month) for row in mine} == {month}
    at_once = etl.incremental_merge(spark, os.path.join(data_dir, "odd"), lines, master, run_folder(spark, "test-at-once"))
    assert rows(reports.daily_sales(at_once).collect()) == rows(reports.daily_sales(read_warehouse(spark, out)).collect())


def test_master_data_is_joined_once_for_all_months(spark, monkeypatch):
    lines = [(i, f"2020-0{1 + i % 2}-05", 7 + i % 3, i, "a", "b", 2, dt.datetime(2020, 1 + i % 2, 6)) for i in range(6)]
    tx = spark.createDataFrame(lines, TRANSACTION_SCHEMA)
    products = [{"product_id": i, "loaded_at": dt.datetime(2019, 1, 1), "store_id": 1, "supplier_id": 1} for i in (7, 8)]
    master = spark.createDataFrame(products, MASTER_SCHEMA)
    out = run_folder(spark, "test-one-join")
    etl.found_warehouse(spark, etl.batch_warehouse(etl.prepare_load(tx.limit(0), master)), out)
    joins, classify = [], etl.classify_lines
    monkeypatch.setattr(etl, "classify_lines", lambda *lines, **options: joins.append(1) or classify(*lines, **options))
    versions.merge_by_month(spark, tx, master, out)
    assert releases.versions(spark, out) == [0, 1, 2] and len(joins) == 1
    assert [read_warehouse(spark, out, version).fact.count() for version in range(3)] == [0, 2, 4]
