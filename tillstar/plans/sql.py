"""Reference SQL (DuckDB dialect) stating what the warehouse reports and checks return.

The warehouse tables are read under their own names (``sales_fact``,
``date_dimension`` and so on). DuckDB numbers Sunday 0 and Saturday 6, and
its sums are wider, so outputs are cast to the report's declared types.
"""

from __future__ import annotations

_DATES = """(SELECT date_id, order_date, CAST(year(order_date) AS INTEGER) AS sales_year,
        CAST(quarter(order_date) AS INTEGER) AS sales_quarter,
        CAST(month(order_date) AS INTEGER) AS sales_month FROM date_dimension)"""

SUPPLIER_PRODUCT_ROLLUP_ALL_SQL = f"""
SELECT s.supplier_id, s.supplier_name, d.sales_year, p.product_id, p.product_name, d.sales_month,
       CAST(sum(f.sale) AS DECIMAL(20,2)) AS total_sales
FROM sales_fact f JOIN {_DATES} d ON f.date_id = d.date_id
JOIN product_dimension p ON f.product_id = p.product_id
JOIN supplier_dimension s ON f.supplier_id = s.supplier_id
GROUP BY GROUPING SETS (
  (s.supplier_id, s.supplier_name, d.sales_year, p.product_id, p.product_name, d.sales_month),
  (s.supplier_id, s.supplier_name, d.sales_year, p.product_id, p.product_name),
  (s.supplier_id, s.supplier_name, d.sales_year, p.product_id))"""

SALES_OUTLIERS_SQL = """
WITH j AS (
  SELECT f.product_id, p.product_name, d.order_date, f.sale
  FROM sales_fact f JOIN date_dimension d ON f.date_id = d.date_id
  JOIN product_dimension p ON f.product_id = p.product_id),
s AS (SELECT product_id, sum(sale) AS total, count(sale) AS n FROM j GROUP BY product_id)
SELECT j.product_id, j.product_name, j.order_date, j.sale AS daily_sale,
       CAST(round(CAST(s.total AS DECIMAL(38,10)) / s.n, 6) AS DECIMAL(14,6)) AS avg_daily_sale
FROM j JOIN s USING (product_id)
WHERE j.sale * s.n > 1.5 * s.total
ORDER BY j.product_id, j.order_date"""

DAILY_SALES_SQL = """
SELECT d.date_id, d.order_date, d.day_of_week, count(*) AS fact_rows,
       CAST(sum(f.sale) AS DECIMAL(20,2)) AS total_sales
FROM sales_fact f JOIN date_dimension d ON f.date_id = d.date_id
GROUP BY d.date_id, d.order_date, d.day_of_week"""

STAR_JOIN_SQL = """
SELECT f.transaction_id, f.date_id, f.order_id, f.customer_id, f.product_id, f.store_id, f.supplier_id, f.sale,
       d.order_date, d.year, d.month, d.day_of_week, c.customer_name, c.gender, p.product_name,
       p.product_price, s.store_name, u.supplier_name
FROM sales_fact f JOIN date_dimension d ON f.date_id = d.date_id
JOIN customer_dimension c ON f.customer_id = c.customer_id
JOIN product_dimension p ON f.product_id = p.product_id
JOIN store_dimension s ON f.store_id = s.store_id
JOIN supplier_dimension u ON f.supplier_id = u.supplier_id"""

CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, CAST({key} AS BIGINT) AS key_value, count(*) AS rows
FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for table, key in [
        ("sales_fact", "transaction_id"),
        ("date_dimension", "date_id"),
        ("order_dimension", "order_id"),
        ("customer_dimension", "customer_id"),
        ("product_dimension", "product_id"),
        ("store_dimension", "store_id"),
        ("supplier_dimension", "supplier_id"),
    ]
)

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{col}' AS fk_column, CAST(f.{col} AS BIGINT) AS key_value, count(*) AS fact_rows
FROM sales_fact f WHERE f.{col} IS NOT NULL AND f.{col} NOT IN (SELECT {col} FROM {dim} WHERE {col} IS NOT NULL)
GROUP BY f.{col}"""
    for col, dim in [
        ("date_id", "date_dimension"),
        ("order_id", "order_dimension"),
        ("customer_id", "customer_dimension"),
        ("product_id", "product_dimension"),
        ("store_id", "store_dimension"),
        ("supplier_id", "supplier_dimension"),
    ]
)

CHECK_WAREHOUSE_DOMAINS_SQL = " UNION ".join(
    f"""SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({key} AS BIGINT) AS key_value,
       {col} AS value, CAST(length({col}) AS INTEGER) AS length
FROM {table} WHERE length({col}) > {limit}"""
    for table, col, key, limit in [
        ("customer_dimension", "customer_name", "customer_id", 255),
        ("customer_dimension", "gender", "customer_id", 10),
        ("product_dimension", "product_name", "product_id", 255),
        ("store_dimension", "store_name", "store_id", 255),
        ("supplier_dimension", "supplier_name", "supplier_id", 255),
    ]
)

CHECK_DATE_DIMENSION_SQL = """
SELECT DISTINCT date_id, 'attributes' AS problem FROM date_dimension
WHERE date_id IS DISTINCT FROM CAST(strftime(order_date, '%Y%m%d') AS INTEGER)
   OR year IS DISTINCT FROM year(order_date) OR month IS DISTINCT FROM month(order_date)
   OR day IS DISTINCT FROM day(order_date) OR day_of_month IS DISTINCT FROM day(order_date)
   OR day_of_year IS DISTINCT FROM dayofyear(order_date)
   OR day_of_week IS DISTINCT FROM upper(dayname(order_date))
UNION ALL
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER), 'missing_day'
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS d FROM date_dimension)
WHERE CAST(d AS DATE) NOT IN (SELECT order_date FROM date_dimension WHERE order_date IS NOT NULL)"""

# Query name -> reference SQL over the warehouse tables.
WAREHOUSE_SQL: dict[str, str] = {
    "supplier_product_rollup_all": SUPPLIER_PRODUCT_ROLLUP_ALL_SQL,
    "sales_outliers": SALES_OUTLIERS_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "star_join": STAR_JOIN_SQL,
    "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "check_warehouse_domains": CHECK_WAREHOUSE_DOMAINS_SQL,
    "check_date_dimension": CHECK_DATE_DIMENSION_SQL,
}
