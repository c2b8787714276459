"""Constraint checks on planted faults, and approximate reports within their bounds."""

import datetime as dt
import math
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tillstar.operators import checks
from tillstar.operators.cleanse import clean_transactions
from tillstar.operators.dimensions import calendar, customer_dimension
from tillstar.plans import reports
from tillstar.sources.files import read_warehouse
from tillstar.sources.schemas import TRANSACTION_SCHEMA
from tests.test_reports import make_wh

D = dt.date


def test_planted_key_faults_are_reported(spark):
    wh = make_wh(spark, [(D(2019, 1, 1), 1, 5, "1"), (D(2019, 1, 2), 2, 6, "2")])
    fact = wh.fact.unionByName(wh.fact.limit(1)).unionByName(
        spark.createDataFrame([(None, 20190103, 99, 77, 5, 3, 7, Decimal("1"))], wh.fact.schema)
    )
    bad = wh.replace(fact=fact, store=wh.store.unionByName(wh.store))
    pk = {(r.table_name, r.key_value): r.rows for r in checks.check_primary_keys(bad.tables()).collect()}
    assert pk[("sales_fact", 1)] == 2 and pk[("sales_fact", None)] == 1 and pk[("store_dimension", 3)] == 2
    fk = {(r.fk_column, r.key_value): r.fact_rows for r in checks.check_foreign_keys(bad.tables()).collect()}
    assert fk == {("order_id", 99): 1, ("customer_id", 77): 1}


def test_planted_calendar_faults_are_reported(spark):
    days = calendar(spark, D(2019, 1, 1), D(2019, 1, 10)).where("date_id != 20190105")
    broken = days.withColumn("day_of_week", F.when(F.col("date_id") == 20190102, "MONDAY").otherwise(F.col("day_of_week")))
    got = {(r.date_id, r.problem) for r in checks.check_date_dimension(broken).collect()}
    assert got == {(20190102, "attributes"), (20190105, "missing_day")}


def test_long_text_is_reported_by_code_points(spark):
    wh = make_wh(spark, [(D(2019, 1, 1), 1, 5, "1")])
    name = "é" * 256  # 256 code points, 512 bytes
    wh = wh.replace(customer=spark.createDataFrame([(1, name, "not-disclosed")], wh.customer.schema))
    got = {(r.column_name, r.length) for r in checks.text_violations(wh.tables()).collect()}
    assert got == {("customer_name", 256), ("gender", 13)}


def test_latest_line_decides_customer(spark):
    t = dt.datetime(2020, 1, 1)
    # Made-up customer lines: a NULL date never wins, a later receipt breaks ties.
    rows = [
        (1, "2020-01-02", 5, 9, "Old", "Male", 1, t),
        (2, None, 5, 9, "Undated", "Male", 1, t + dt.timedelta(days=9)),
        (3, "2020-01-03", 5, 9, "New", "Female", 1, t),
        (4, "2020-01-03", 5, 9, "Newest", None, 1, t + dt.timedelta(hours=1)),
    ]
    dim = customer_dimension(clean_transactions(spark.createDataFrame(rows, TRANSACTION_SCHEMA))).collect()
    assert [(r.customer_id, r.customer_name, r.gender) for r in dim] == [(9, "Newest", None)]


def test_approx_distinct_within_five_percent(spark, data_dir):
    wh = read_warehouse(spark, os.path.join(data_dir, "sf0.01"))
    approx = reports.approx_distinct_customers_monthly(wh)
    joined = wh.fact.join(wh.date, "date_id").join(wh.supplier, "supplier_id")
    exact = joined.groupBy(
        "supplier_id", F.year("order_date").alias("sales_year"), F.month("order_date").alias("sales_month")
    ).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("d"))
    both = approx.join(exact, ["supplier_id", "sales_year", "sales_month"], "full").collect()
    assert both
    for r in both:
        assert r.fact_rows == r.n
        assert abs(r.approx_customers - r.d) <= 0.05 * r.d


def test_approx_quantiles_within_rank_error(spark, data_dir):
    wh = read_warehouse(spark, os.path.join(data_dir, "sf0.01"))
    got = {r.product_id: r for r in reports.approx_sale_quantiles_by_product(wh).collect()}
    sales = {}
    for r in wh.fact.where("sale IS NOT NULL").select("product_id", "sale").collect():
        sales.setdefault(r.product_id, []).append(r.sale)
    assert set(got) == set(sales)
    for pid, values in sales.items():
        values.sort()
        n = len(values)
        assert got[pid].fact_rows == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, got[pid].median_sale), (0.9, got[pid].p90_sale)):
            target = math.ceil(q * n)
            window = values[max(0, target - 1 - slack): target + slack]
            assert value in window, (pid, q)
