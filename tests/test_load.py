"""Enrichment, fact numbering and whole-load laws."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from tillstar.operators import checks
from tillstar.operators.cleanse import clean_master_prices, clean_transactions
from tillstar.operators.enrich import choose_master, enrich, unmatched
from tillstar.operators.fact import sales_fact
from tillstar.plans import etl, jobs, reports
from tillstar.session import run_folder
from tillstar.sources import releases
from tillstar.sources.files import read_inputs, read_warehouse
from tillstar.sources.schemas import MASTER_SCHEMA, TRANSACTION_SCHEMA, WAREHOUSE_SCHEMAS

T0 = dt.datetime(2020, 1, 1, 12, 0, 0)


def test_identical_lines_and_duplicate_master_rows(spark):
    line = (7, "2020-02-01", 5, 1, "A", "Male", 2, T0)
    tx = spark.createDataFrame([line, line], TRANSACTION_SCHEMA)
    master = spark.createDataFrame(
        [
            (5, "Drone", "$10.00", 2, "S", 4, "St", T0),
            (5, "Drone", "$10.00", 2, "S", 4, "St", T0),
            (5, "Drone", "$9.00", 1, "S", 9, "St", T0),
            (5, "Drone", "n/a", 0, "S", 1, "St", T0),
        ],
        MASTER_SCHEMA,
    )
    enriched = enrich(clean_transactions(tx), choose_master(clean_master_prices(master)))
    fact = sales_fact(enriched).collect()
    assert len(fact) == 2
    assert sorted(r.transaction_id for r in fact) == [70001, 70002]
    assert {(r.supplier_id, r.store_id, r.sale) for r in fact} == {(1, 9, Decimal("18.00"))}


def test_sale_out_of_range_is_null(spark):
    tx = spark.createDataFrame([(1, "2020-02-01", 5, 1, "A", "M", 100000, T0)], TRANSACTION_SCHEMA)
    master = spark.createDataFrame([(5, "TV", "$1299.00", 1, "S", 1, "St", T0)], MASTER_SCHEMA)
    row = enrich(clean_transactions(tx), choose_master(clean_master_prices(master))).first()
    assert row.sale is None and row.price == Decimal("1299.00")


def test_matched_plus_unmatched_is_feed(spark, data_dir):
    tx, master = read_inputs(spark, os.path.join(data_dir, "odd"))
    clean = clean_transactions(tx)
    chosen = choose_master(clean_master_prices(master))
    assert enrich(clean, chosen).count() + unmatched(clean, master).count() == tx.count()


def test_batch_load_laws(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    tx, master = read_inputs(spark, root)
    out = run_folder(spark, "test-warehouse")
    wh = etl.batch_load(spark, tx, master, out)
    tables = wh.tables()
    assert checks.check_primary_keys(tables).count() == 0
    assert checks.check_foreign_keys(tables).count() == 0
    # Lines without an order number are matched but rejected, so the fact holds
    # the enriched total less their sales, as the reconciliation reports it.
    enriched = jobs.enrich_transactions(spark, root)
    rejected = enriched.where("order_id IS NULL").agg(F.sum("sale")).first()[0] or 0
    total = jobs.total_sale(spark, root).first().total_sale
    fact_total = wh.fact.agg(F.sum("sale")).first()[0]
    assert fact_total == total - rejected
    assert fact_total == jobs.load_reconciliation(spark, root).first().fact_sale_total
    rollup_total = reports.supplier_sales_rollup(wh).where("supplier_id IS NULL AND supplier_name IS NULL").first()
    fact_dated = wh.fact.where("date_id IS NOT NULL AND supplier_id IS NOT NULL").agg(F.sum("sale")).first()[0]
    assert rollup_total.total_sales == fact_dated
    before = sorted(map(tuple, wh.fact.collect()))
    again = etl.batch_load(spark, tx, master, out)
    assert sorted(map(tuple, again.fact.collect())) == before


def test_round_trip_keeps_rows_and_types(spark, data_dir):
    tx, master = read_inputs(spark, os.path.join(data_dir, "odd"))
    built, back = etl.round_trip(spark, tx, master, run_folder(spark, "test-round-trip"))
    for name, df in built.tables().items():
        read = back.tables()[name]
        assert read.schema.simpleString() == WAREHOUSE_SCHEMAS[name].simpleString() == df.select(*read.columns).schema.simpleString()
        assert read.exceptAll(df.select(*read.columns)).count() == 0, name
        assert df.select(*read.columns).exceptAll(read).count() == 0, name


def test_incremental_merge_is_idempotent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    tx, master = read_inputs(spark, root)
    existing = read_warehouse(spark, root)
    out = run_folder(spark, "test-merge")
    first = etl.incremental_merge(spark, root, tx, master, out)
    snapshot = {n: df.collect() for n, df in first.tables().items()}
    assert existing.fact.exceptAll(first.fact).count() == 0
    new_rows = first.fact.count() - existing.fact.count()
    assert new_rows == jobs.fact_sales(spark, root).count()
    new_ids = first.fact.exceptAll(existing.fact).select("transaction_id")
    assert new_ids.distinct().count() == new_rows
    assert new_ids.join(existing.fact, "transaction_id", "left_semi").count() == 0
    second = etl.incremental_merge(spark, out, tx, master, out)
    for name, df in second.tables().items():
        assert sorted(map(tuple, df.collect()), key=str) == sorted(map(tuple, snapshot[name]), key=str), name


def test_quarantine_codes_in_order(spark):
    from tillstar.operators.quality import quarantine

    # Made-up lines, each with a different set of defects.
    lines = [
        (None, "bad", 99, 1, "A", "M", None, T0),
        (2, "2020-02-01", 5, 1, "A", "M", 1, T0),
        (3, "2020-02-01", 6, 1, "A", "M", 100000, T0),
        (4, "2020-02-30", 7, 1, "A", "M", 1, T0),
    ]
    master = [
        (5, "Cam", "$10.00", 1, "S", 1, "St", T0),
        (6, "TV", "$1299.00", 1, "S", 1, "St", T0),
        (7, "Lamp", "n/a", 1, "S", 1, "St", T0),
    ]
    clean = clean_transactions(spark.createDataFrame(lines, TRANSACTION_SCHEMA))
    chosen = choose_master(clean_master_prices(spark.createDataFrame(master, MASTER_SCHEMA)))
    got = {r.order_id: (list(r.issues), r.rejected) for r in quarantine(clean, chosen).collect()}
    assert got == {
        None: (["null_order_id", "no_master_row", "invalid_date", "null_quantity"], True),
        3: (["sale_out_of_range"], False),
        4: (["invalid_date", "invalid_price"], False),
    }


def test_results_of_one_job_don_t_disturb_each_other(spark, data_dir):
    for job in (jobs.transaction_quarantine, jobs.merge_product_dimension, jobs.fact_sales):
        first = job(spark, os.path.join(data_dir, "odd"))
        count = first.count()
        second = job(spark, os.path.join(data_dir, "sf0.001"))
        assert first.count() == count != second.count() > 0


def test_a_merge_that_stops_leaves_the_warehouse_as_it_was(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    tx, master = read_inputs(spark, root)
    out = run_folder(spark, "test-stopped-merge")
    half = tx.where("order_id % 2 = 0")
    etl.incremental_merge(spark, root, half, master, out)
    tables = {name: rows(df.collect()) for name, df in read_warehouse(spark, out).tables().items()}
    write = etl.write_load_table

    def stop_at_stores(df, name, path):
        if name == "store_dimension":
            raise RuntimeError("made-up failure while tables are written")
        write(df, name, path)

    monkeypatch.setattr(etl, "write_load_table", stop_at_stores)
    with pytest.raises(RuntimeError):
        etl.incremental_merge(spark, out, tx, master, out)
    assert {name: rows(df.collect()) for name, df in read_warehouse(spark, out).tables().items()} == tables
    monkeypatch.setattr(etl, "write_load_table", write)
    merged = etl.incremental_merge(spark, out, tx, master, out)
    assert merged.fact.count() == len(tables["sales_fact"]) + jobs.fact_sales(spark, root).count()
    etl.incremental_merge(spark, out, half.limit(0), master, out)
    assert releases.versions(spark, out) == [0, 1]
    assert rows(read_warehouse(spark, out, 0).fact.collect()) == rows(merged.fact.collect())
    with pytest.raises(ValueError):
        read_warehouse(spark, out, 7)
    with pytest.raises(RuntimeError):
        releases.publish(spark, out, releases.release(spark, out, 0), {})
