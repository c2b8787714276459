"""Analyses, histories and repair on rows made up here, and reports against plain Python."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.helpers import rows
from tests.test_reports import make_wh
from tillstar.operators import checks
from tillstar.operators.history import customer_history
from tillstar.plans import analysis, jobs, repair, reports
from tillstar.session import run_folder
from tillstar.sources.files import read_warehouse, write_warehouse
from tillstar.sources.schemas import SALES_FACT_SCHEMA

D, T = dt.date, dt.datetime


def test_pairs_of_one_huge_order_are_split_and_counted_once(spark, monkeypatch):
    monkeypatch.setattr(analysis, "PRODUCTS_PER_BLOCK", 7)
    draw = random.Random(1)
    orders = {1: range(60), 2: [3], 3: [3, 5], 4: [None], **{i: draw.sample(range(80), 4) for i in range(5, 40)}}
    sold = [(order, product) for order, products in orders.items() for product in products]
    got = analysis.products_bought_together(spark.createDataFrame(sold + sold[:50], "order_id long, product_id long"))
    baskets = [set(products) for products in orders.values() if None not in products]
    single = Counter(p for basket in baskets for p in basket)
    both = Counter((a, b) for basket in baskets for a in basket for b in basket if a < b)
    want = [(a, b, n, single[a], single[b], n * len(baskets) / (single[a] * single[b])) for (a, b), n in both.items()]
    assert rows(got.collect()) == rows(want)


def test_retention_follows_each_cohort(spark):
    sales = [
        (D(2019, 1, 5), 1, 5, "1.00"), (D(2019, 1, 9), 1, 5, "2.00"), (D(2019, 3, 1), 1, 5, None), (D(2020, 1, 1), 1, 6, "4.00"),
        (D(2019, 1, 31), 2, 5, "8.00"), (D(2019, 3, 31), 3, 5, "16.00"), (D(2019, 4, 1), 3, 5, "32.00"),
    ]
    got = analysis.customer_retention(make_wh(spark, sales)).collect()
    january, march = D(2019, 1, 1), D(2019, 3, 1)
    assert rows(got) == rows([
        (january, 0, 2, 2, Decimal("11.00")), (january, 2, 2, 1, None), (january, 12, 2, 1, Decimal("4.00")),
        (march, 0, 1, 1, Decimal("16.00")), (march, 1, 1, 1, Decimal("32.00")),
    ])


def test_names_have_periods_without_gaps(spark):
    morning, noon = T(2020, 5, 1, 8), T(2020, 5, 1, 12)
    lines = [
        (1, "Ann", "F", D(2020, 1, 1), noon), (1, "Old", "F", D(2020, 1, 1), morning), (1, "Ann", "F", D(2020, 1, 5), noon),
        (1, "Ann B", None, D(2020, 2, 1), noon), (1, "Ann", "F", D(2020, 3, 1), noon), (1, "Late", "F", None, noon),
        (2, "Bo", None, None, morning), (2, "Bob", "M", None, noon), (3, None, None, D(2020, 1, 1), noon), (None, "X", "F", D(2020, 1, 1), noon),
    ]
    schema = "customer_id long, customer_name string, gender string, order_date date, received_at timestamp"
    assert rows(customer_history(spark.createDataFrame(lines * 2, schema)).collect()) == rows([
        (1, "Ann", "F", D(2020, 1, 1), D(2020, 1, 31)), (1, "Ann B", None, D(2020, 2, 1), D(2020, 2, 29)), (1, "Ann", "F", D(2020, 3, 1), None),
        (2, "Bob", "M", None, None), (3, None, None, D(2020, 1, 1), None),
    ])


def test_price_periods_join_equal_prices(spark):
    t = [T(2020, 1, day) for day in range(1, 12)]
    one, two = Decimal("1.00"), Decimal("2.00")
    versions = [
        (5, t[0], t[1], one, True), (5, t[1], t[3], one, True), (5, t[3], t[4], two, True), (5, t[4], t[5], Decimal("0.00"), False),
        (5, t[5], None, two, True), (6, t[10], None, one, True),
    ]
    feed = [(5, t[0], 2), (5, t[2], None), (5, t[3], 3), (5, t[4], 9), (5, t[8], -1), (7, t[8], 1), (None, t[8], 1)]
    got = analysis.sales_by_price_period(
        spark.createDataFrame(feed, "product_id long, received_at timestamp, quantity int"),
        spark.createDataFrame(versions, "product_id long, valid_from timestamp, valid_to timestamp, price decimal(10,2), price_valid boolean"),
    )
    assert rows(got.collect()) == rows([
        (5, one, t[0], t[3], 2, 2, 3.0, 2 / 3), (5, two, t[3], t[4], 1, 3, 1.0, 1.0),
        (5, two, t[5], None, 1, -1, 3.0, 1 / 3), (6, one, t[10], None, 0, 0, 0.0, None),
    ])


def test_repair_keeps_every_sale(spark):
    wh = make_wh(spark, [(D(2019, 1, 5), 1, 5, "1.00"), (D(2019, 1, 6), 1, 5, None)], end=D(2019, 1, 31))
    more = [
        (1, 20190105, 1, 1, 5, 3, 7, Decimal("1.00")), (2, 20190106, 2, 1, 5, 3, 7, Decimal("9.00")),
        (8, 20200229, 90, 91, 92, None, 94, None), (9, 20190230, 90, None, 5, 95, 7, Decimal("3.00")), (9, 20190230, 90, None, 5, 95, 7, Decimal("3.00")),
    ]
    broken = wh.replace(fact=wh.fact.unionByName(spark.createDataFrame(more, SALES_FACT_SCHEMA)), store=wh.store.unionByName(wh.store))
    root, out, again = (run_folder(spark, "test-repair") for _ in range(3))
    write_warehouse(broken, root)
    fixed = repair.repair_warehouse(spark, root, out)
    assert sorted(r.transaction_id for r in fixed.fact.collect()) == [1, 8, 9]
    assert sorted(r.transaction_id for r in spark.read.parquet(f"{out}/{repair.CONFLICTS}.parquet").collect()) == [2, 2]
    assert checks.check_primary_keys(fixed.tables()).count() == checks.check_foreign_keys(fixed.tables()).count() == 0
    days = {r.date_id: r.order_date for r in fixed.date.where("date_id in (20200229, 20190230)").collect()}
    assert days == {20200229: D(2020, 2, 29), 20190230: None}
    twice = repair.repair_warehouse(spark, out, again)
    for name, table in twice.tables().items():
        assert rows(table.collect()) == rows(fixed.tables()[name].collect()), name


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def stored(request, spark, data_dir):
    """A warehouse and its sales, each with the rows of its dimensions."""
    wh = read_warehouse(spark, os.path.join(data_dir, request.param))
    by_key = {}
    for name in ("date", "product", "supplier", "customer"):
        by_key[name] = defaultdict(list)
        for row in getattr(wh, name).collect():
            by_key[name][row[f"{name}_id"]].append(row)
    return wh, wh.fact.collect(), by_key


def _joined(stored, name):
    _, fact, by_key = stored
    return [(sale, day.order_date, other) for sale in fact for day in by_key["date"][sale.date_id] for other in by_key[name][sale[f"{name}_id"]]]


def _total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def test_supplier_rollup_adds_up_on_every_level(stored):
    levels = defaultdict(list)
    for sale, day, supplier in _joined(stored, "supplier"):
        keys = supplier.supplier_id, supplier.supplier_name, day.year, (day.month + 2) // 3, day.month
        for depth in range(6):
            levels[depth, keys[:depth]].append(sale.sale)
    want = [(*keys, *[None] * (5 - depth), _total(sales)) for (depth, keys), sales in levels.items()]
    assert rows(reports.supplier_sales_rollup(stored[0]).collect()) == rows(want)


def test_weekend_products_by_count(stored):
    counts = defaultdict(Counter)
    for _, day, product in _joined(stored, "product"):
        if day.weekday() >= 5:
            for year in (None, day.year):
                counts[year][product.product_id, product.product_name] += 1
    best = {year: sorted(c.items(), key=lambda x: (-x[1], x[0][0], x[0][1] or ""))[:5] for year, c in counts.items()}
    assert [tuple(r) for r in reports.top_weekend_products(stored[0], 5).collect()] == [(*key, n) for key, n in best.pop(None)]
    want = [(year, rank, *key, n) for year, own in best.items() for rank, (key, n) in enumerate(own, 1)]
    assert rows(reports.top_weekend_products_by_year(stored[0], 5).collect()) == rows(want)


def test_quarters_add_up_to_the_year(stored):
    sales = defaultdict(lambda: [[], [], [], []])
    for sale, day, product in _joined(stored, "product"):
        sales[day.year, product.product_id, product.product_name][(day.month - 1) // 3].append(sale.sale)
    # A quarter in which something sold, but nothing at a known price, has no total.
    want = []
    for key, quarters in sales.items():
        others = [sum(map(len, quarters)) > len(q) for q in quarters]
        want.append((*key, *[_total(q + [Decimal("0.00")] * other) for q, other in zip(quarters, others)], _total(sum(quarters, []))))
    assert rows(reports.quarterly_product_sales_all_years(stored[0]).collect()) == rows(want)


def test_customers_by_sales_then_variety(stored):
    bought = defaultdict(list)
    for sale, day, customer in _joined(stored, "customer"):
        bought[day.year, customer.customer_id, customer.customer_name].append((sale.product_id, sale.sale))
    ranked = defaultdict(list)
    for (year, *customer), sales in bought.items():
        ranked[year].append((*customer, len({p for p, _ in sales} - {None}), _total(s for _, s in sales)))
    for own in ranked.values():
        own.sort(key=lambda r: (r[3] is None, -(r[3] or 0), -r[2], r[0], r[1] or ""))
    assert [tuple(r) for r in reports.top_customers(stored[0], 2019, 5).collect()] == ranked[2019][:5]
    want = [(year, rank, *row) for year, own in ranked.items() for rank, row in enumerate(own[:5], 1)]
    assert rows(reports.top_customers_by_year(stored[0], 5).collect()) == rows(want)


def test_refreshed_reports_equal_those_of_a_merged_warehouse(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    jobs.warehouse_incremental_merge(spark, root)
    merged = jobs._merged(spark, root).warehouse
    out = run_folder(spark, "test-refreshed")
    write_warehouse(merged, out)
    stored = read_warehouse(spark, out)
    assert rows(jobs.refreshed_top_customers(spark, root).collect()) == rows(reports.top_customers(stored, 2019, 5).collect())
    assert rows(jobs.refreshed_supplier_performance(spark, root).collect()) == rows(reports.supplier_performance_view(stored).collect())
