"""Report rules on small hand-made warehouses."""

import datetime as dt
from decimal import Decimal

from tillstar.operators.dimensions import calendar
from tillstar.operators.ranking import top_k_per_group
from tillstar.plans import reports
from tillstar.sources.files import Warehouse
from tillstar.sources.schemas import (
    CUSTOMER_DIMENSION_SCHEMA,
    ORDER_DIMENSION_SCHEMA,
    PRODUCT_DIMENSION_SCHEMA,
    SALES_FACT_SCHEMA,
    STORE_DIMENSION_SCHEMA,
    SUPPLIER_DIMENSION_SCHEMA,
)
from pyspark.sql import functions as F


def make_wh(spark, sales, start=dt.date(2019, 1, 1), end=dt.date(2020, 12, 31)):
    """sales: (date, customer_id, product_id, sale) tuples; store 3, supplier 7."""
    fact = [
        (i + 1, int(d.strftime("%Y%m%d")), i + 1, c, p, 3, 7, Decimal(s) if s is not None else None)
        for i, (d, c, p, s) in enumerate(sales)
    ]
    products = sorted({p for _, _, p, _ in sales})
    customers = sorted({c for _, c, _, _ in sales})
    return Warehouse(
        date=calendar(spark, start, end),
        order=spark.createDataFrame([(i + 1,) for i in range(len(sales))], ORDER_DIMENSION_SCHEMA),
        customer=spark.createDataFrame([(c, f"C{c}", "Male") for c in customers], CUSTOMER_DIMENSION_SCHEMA),
        product=spark.createDataFrame([(p, f"P{p}", Decimal("1.00")) for p in products], PRODUCT_DIMENSION_SCHEMA),
        store=spark.createDataFrame([(3, "Tech Haven")], STORE_DIMENSION_SCHEMA),
        supplier=spark.createDataFrame([(7, "DJI")], SUPPLIER_DIMENSION_SCHEMA),
        fact=spark.createDataFrame(fact, SALES_FACT_SCHEMA),
    )


D = dt.date


def test_outliers_strictly_above(spark):
    wh = make_wh(spark, [(D(2019, 1, 1), 1, 5, "10"), (D(2019, 1, 2), 1, 5, "10"), (D(2019, 1, 3), 1, 5, "40"),
                         (D(2019, 1, 1), 1, 6, "10"), (D(2019, 1, 2), 1, 6, "30")])
    got = reports.sales_outliers(wh).collect()
    assert [(r.product_id, r.daily_sale, r.avg_daily_sale) for r in got] == [
        (5, Decimal("40.00"), Decimal("20.000000"))
    ]


def test_weekend_counts_rows(spark):
    wh = make_wh(spark, [(D(2019, 1, d), 1, 5, "1") for d in (4, 5, 6, 7)])
    got = reports.top_weekend_products(wh).collect()
    assert [(r.product_id, r.weekend_sales_count) for r in got] == [(5, 2)]


def test_single_sale_levels(spark):
    wh = make_wh(spark, [(D(2019, 5, 2), 1, 5, "9.99")])
    assert reports.supplier_sales_rollup(wh).count() == 6
    assert reports.supplier_product_rollup(wh, "DJI", 2019).count() == 3
    q = reports.quarterly_product_sales(wh, 2019).first()
    assert (q.Q1_sales, q.Q2_sales, q.Q3_sales, q.Q4_sales, q.total_yearly_sales) == (
        Decimal("0.00"), Decimal("9.99"), Decimal("0.00"), Decimal("0.00"), Decimal("9.99"))


def test_months_merge_across_years(spark):
    wh = make_wh(spark, [(D(2019, 1, 10), 1, 101, "5"), (D(2020, 1, 10), 1, 101, "7")])
    monthly = reports.store_product_monthly_sales(wh, "Tech Haven", 101).collect()
    assert [(r.sales_month, r.store_product_monthly_sales) for r in monthly] == [(1, Decimal("12.00"))]
    assert reports.supplier_performance_view(wh).count() == 2


def test_name_filters_ignore_case_and_accents(spark):
    wh = make_wh(spark, [(D(2019, 3, 1), 1, 5, "5")])
    assert reports.supplier_product_rollup(wh, "dji", 2019).count() == 3
    assert reports.store_product_monthly_sales(wh, "TECH HAVEN", 5).count() == 1
    assert reports.store_product_monthly_sales(wh, "Tech Haven ", 5).count() == 0


def test_top_customers_ties_take_lowest_ids(spark):
    wh = make_wh(spark, [(D(2019, 6, 1), c, 5, "10") for c in (16, 11, 15, 12, 14, 13)])
    got = reports.top_customers(wh, 2019, 5).collect()
    assert [r.customer_id for r in got] == [11, 12, 13, 14, 15]


def test_repeated_dimension_key_repeats_rows(spark):
    wh = make_wh(spark, [(D(2019, 6, 1), 1, 5, "10")])
    doubled = wh.replace(customer=wh.customer.unionByName(wh.customer))
    got = reports.top_customers(doubled, 2019, 5).first()
    assert got.total_sales == Decimal("20.00") and got.unique_products_purchased == 1
    days = wh.replace(date=wh.date.unionByName(wh.date.where(F.col("date_id") == 20190601)))
    assert reports.daily_sales(days).where("date_id = 20190601").first().fact_rows == 2


def test_calendar_sizes(spark):
    assert calendar(spark, D(2019, 1, 1), D(2019, 12, 31)).count() == 365
    assert calendar(spark, D(2020, 1, 1), D(2020, 12, 31)).count() == 366
    assert calendar(spark, D(2020, 1, 1), D(2019, 1, 1)).count() == 0
    first = calendar(spark, D(2019, 1, 1), D(2019, 1, 1)).first()
    assert (first.date_id, first.day_of_week, first.day_of_year) == (20190101, "TUESDAY", 1)


def test_top_k_per_group_equals_brute_force(spark):
    data = [(g, i, (i * 7919) % 13) for g in range(3) for i in range(200)]
    df = spark.createDataFrame(data, "g int, id int, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = top_k_per_group(df, ["g"], order, 4).select("g", "rank", "id").collect()
    want = []
    for g in range(3):
        ranked = sorted([r for r in data if r[0] == g], key=lambda r: (-r[2], r[1]))[:4]
        want += [(g, k + 1, r[1]) for k, r in enumerate(ranked)]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_report_totals_by_hand(spark):
    sales = [(D(2019, 1, 5), 1, 5, "1.10"), (D(2019, 1, 9), 2, 5, "2.20"), (D(2019, 4, 1), 1, 6, "4.00"),
             (D(2019, 12, 31), 1, 5, "8.00"), (D(2020, 1, 1), 1, 5, "16.00"), (D(2019, 7, 1), 1, 6, None)]
    wh = make_wh(spark, sales)
    money = lambda rows: sorted([tuple(str(v) for v in r) for r in rows])
    assert money(reports.store_analysis_view(wh).select("store_id", "product_id", "store_total").collect()) == [
        ("3", "5", "27.30"), ("3", "6", "4.00")]
    performance = reports.supplier_performance_view(wh).select("sales_year", "sales_month", "monthly_sales").collect()
    assert money(performance) == [("2019", "1", "3.30"), ("2019", "12", "8.00"), ("2019", "4", "4.00"),
                                  ("2019", "7", "None"), ("2020", "1", "16.00")]
    quarters = reports.quarterly_product_sales(wh, 2019).collect()
    assert [[str(r[f"Q{q}_sales"]) for q in (1, 2, 3, 4)] for r in quarters] == [
        ["3.30", "0.00", "0.00", "8.00"], ["0.00", "4.00", "0.00", "0.00"]]
    rollup = reports.supplier_product_rollup(wh, "DJI", 2019).select("product_id", "product_name", "sales_month", "total_sales")
    assert [tuple(str(v) for v in r) for r in rollup.where("product_id = 5").collect() if r.product_name] == [
        ("5", "P5", "None", "11.30"), ("5", "P5", "1", "3.30"), ("5", "P5", "12", "8.00")]
    months = reports.store_product_monthly_sales(wh, "Tech Haven", 5).select("sales_month", "store_product_monthly_sales")
    assert [tuple(str(v) for v in r) for r in months.collect()] == [("1", "19.30"), ("12", "8.00")]
