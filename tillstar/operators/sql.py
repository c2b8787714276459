"""Reference SQL (DuckDB dialect) stating what the load operators return.

The raw inputs are read as tables ``transaction_feed`` and
``product_master``. Each constant is a complete query; the tests run it next
to the Spark operator and compare the rows.
"""

from __future__ import annotations

# Shared definitions: cleaned lines, cleaned master rows, chosen master row per
# product, enriched lines (with the exact product), fact rows.
_CLEAN = r"""
clean AS (
  SELECT order_id, d AS order_date,
         CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id,
         product_id, customer_id, customer_name, gender, quantity, received_at,
         d IS NOT NULL AS date_valid
  FROM (
    SELECT *, CAST(COALESCE(
        CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d') END,
        CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(s, '%Y-%m-%d %H:%M:%S') END,
        CASE WHEN regexp_full_match(s, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(s, '%m/%d/%Y') END
      ) AS DATE) AS d
    FROM (SELECT *, regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS s FROM transaction_feed)
  )
)"""

_CLEAN_MASTER = r"""
cm AS (
  SELECT product_id, product_name, product_price,
         CAST(COALESCE(v, 0) AS DECIMAL(10,2)) AS price, v IS NOT NULL AS price_valid,
         supplier_id, supplier_name, store_id, store_name, loaded_at
  FROM (
    SELECT *, CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   THEN TRY_CAST(s AS DECIMAL(10,2)) END AS v
    FROM (SELECT *, regexp_replace(replace(product_price, '$', ''), '^\s+|\s+$', '', 'g') AS s FROM product_master)
  )
)"""

_CHOSEN = """
chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT product_id, product_name, price, price_valid, supplier_id, supplier_name, store_id, store_name,
           row_number() OVER (PARTITION BY product_id ORDER BY price_valid DESC,
             supplier_id ASC NULLS LAST, store_id ASC NULLS LAST, price ASC NULLS LAST,
             product_name ASC NULLS LAST, supplier_name ASC NULLS LAST, store_name ASC NULLS LAST) AS rn
    FROM cm)
  WHERE rn = 1
)"""

_ENRICHED = """
enriched AS (
  SELECT c.*, m.product_name, m.price, m.price_valid, m.supplier_id, m.supplier_name, m.store_id, m.store_name,
         CAST(c.quantity AS DECIMAL(10,0)) * m.price AS exact_sale,
         TRY_CAST(CAST(c.quantity AS DECIMAL(10,0)) * m.price AS DECIMAL(10,2)) AS sale
  FROM clean c JOIN chosen m ON c.product_id = m.product_id
)"""

_FACT = """
fact AS (
  SELECT order_id * 10000 + row_number() OVER (PARTITION BY order_id ORDER BY order_date ASC NULLS FIRST,
           product_id ASC NULLS FIRST, customer_id ASC NULLS FIRST, customer_name ASC NULLS FIRST,
           gender ASC NULLS FIRST, quantity ASC NULLS FIRST, received_at ASC NULLS FIRST) AS transaction_id,
         date_id, order_id, customer_id, product_id, store_id, supplier_id, sale, exact_sale, order_date
  FROM enriched WHERE order_id IS NOT NULL
)"""

_ALL = ",".join([_CLEAN, _CLEAN_MASTER, _CHOSEN, _ENRICHED, _FACT])

_ENRICHED_COLUMNS = """order_id, order_date, date_id, product_id, customer_id, customer_name, gender, quantity,
  received_at, date_valid, product_name, price, price_valid, supplier_id, supplier_name, store_id, store_name, sale"""

_CLEAN_COLUMNS = """order_id, order_date, date_id, product_id, customer_id, customer_name, gender, quantity,
  received_at, date_valid"""

CLEAN_TRANSACTIONS_SQL = f"WITH {_CLEAN} SELECT * FROM clean"

CLEAN_MASTER_PRICES_SQL = f"WITH {_CLEAN_MASTER} SELECT * FROM cm"

MASTER_LOOKUP_SQL = """
SELECT * FROM product_master
WHERE product_id IN (SELECT product_id FROM transaction_feed WHERE product_id IS NOT NULL)"""

ENRICH_TRANSACTIONS_SQL = f"WITH {_ALL} SELECT {_ENRICHED_COLUMNS} FROM enriched"

UNMATCHED_TRANSACTIONS_SQL = f"""WITH {_CLEAN}
SELECT * FROM clean
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM product_master)"""

TOTAL_SALE_SQL = f"""WITH {_ALL}
SELECT count(*) AS enriched_rows, count(*) FILTER (WHERE sale IS NULL) AS null_sale_rows,
       CAST(sum(sale) AS DECIMAL(20,2)) AS total_sale
FROM enriched"""

ENRICHED_PREVIEW_SQL = f"""WITH {_ALL}
SELECT {_ENRICHED_COLUMNS} FROM enriched
ORDER BY ALL ASC NULLS FIRST
LIMIT 50"""

_LINES = f"""{_ALL},
lines AS (
  SELECT c.*, m.product_id IS NOT NULL AS matched, m.price_valid,
         CAST(c.quantity AS DECIMAL(10,0)) * m.price AS exact_sale,
         TRY_CAST(CAST(c.quantity AS DECIMAL(10,0)) * m.price AS DECIMAL(10,2)) AS sale
  FROM clean c LEFT JOIN chosen m ON c.product_id = m.product_id
)"""

TRANSACTION_QUARANTINE_SQL = f"""WITH {_LINES}
SELECT * FROM (
  SELECT {_CLEAN_COLUMNS},
    list_filter([
      CASE WHEN order_id IS NULL THEN 'null_order_id' END,
      CASE WHEN NOT matched THEN 'no_master_row' END,
      CASE WHEN NOT date_valid THEN 'invalid_date' END,
      CASE WHEN matched AND NOT price_valid THEN 'invalid_price' END,
      CASE WHEN quantity IS NULL THEN 'null_quantity' END,
      CASE WHEN matched AND exact_sale IS NOT NULL AND sale IS NULL THEN 'sale_out_of_range' END
    ], lambda x: x IS NOT NULL) AS issues,
    order_id IS NULL OR NOT matched AS rejected
  FROM lines)
WHERE len(issues) > 0"""

LOAD_RECONCILIATION_SQL = f"""WITH {_LINES}
SELECT count(*) AS feed_rows,
       count(*) FILTER (WHERE matched) AS matched_rows,
       count(*) FILTER (WHERE NOT matched) AS unmatched_rows,
       count(*) FILTER (WHERE matched AND order_id IS NULL) AS null_order_rows,
       count(*) FILTER (WHERE matched AND order_id IS NOT NULL) AS fact_rows,
       count(*) FILTER (WHERE matched AND NOT date_valid) AS invalid_date_rows,
       count(*) FILTER (WHERE matched AND NOT price_valid) AS invalid_price_rows,
       count(*) FILTER (WHERE matched AND order_id IS NOT NULL AND sale IS NULL) AS null_sale_rows,
       CAST(sum(sale) FILTER (WHERE matched AND order_id IS NOT NULL) AS DECIMAL(20,2)) AS fact_sale_total
FROM lines"""

MASTER_CONFLICTS_SQL = f"""WITH {_CLEAN_MASTER}, {_CHOSEN.strip()}
SELECT g.product_id, g.master_rows, g.distinct_prices, g.distinct_stores, g.distinct_suppliers,
       c.price AS chosen_price, c.price_valid AS chosen_price_valid,
       c.store_id AS chosen_store_id, c.supplier_id AS chosen_supplier_id
FROM (SELECT product_id, count(*) AS master_rows,
             count(DISTINCT CASE WHEN price_valid THEN price END) AS distinct_prices,
             count(DISTINCT store_id) AS distinct_stores, count(DISTINCT supplier_id) AS distinct_suppliers
      FROM cm GROUP BY product_id HAVING count(*) > 1) g
JOIN chosen c USING (product_id)"""

DIM_ORDER_SQL = "SELECT DISTINCT order_id FROM transaction_feed WHERE order_id IS NOT NULL"

DIM_CUSTOMER_SQL = f"""WITH {_CLEAN}
SELECT customer_id, customer_name, gender FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST,
           received_at DESC NULLS LAST, customer_name DESC NULLS LAST, gender DESC NULLS LAST) AS rn
  FROM clean WHERE customer_id IS NOT NULL)
WHERE rn = 1"""

DIM_PRODUCT_SQL = f"""WITH {_CLEAN_MASTER}, {_CHOSEN.strip()}
SELECT product_id, product_name, price AS product_price FROM chosen"""

DIM_STORE_SQL = """
SELECT store_id, min(store_name) AS store_name FROM product_master
WHERE store_id IS NOT NULL GROUP BY store_id"""

DIM_SUPPLIER_SQL = """
SELECT supplier_id, min(supplier_name) AS supplier_name FROM product_master
WHERE supplier_id IS NOT NULL GROUP BY supplier_id"""

DIM_DATE_SQL = f"""WITH {_ALL}
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS order_date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       upper(dayname(d)) AS day_of_week, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS d
      FROM fact HAVING min(order_date) IS NOT NULL)"""

FACT_SALES_SQL = f"""WITH {_ALL}
SELECT transaction_id, date_id, order_id, customer_id, product_id, store_id, supplier_id, sale FROM fact"""

DIMENSION_NAME_CONFLICTS_SQL = """
SELECT 'supplier' AS entity, supplier_id AS id, count(DISTINCT supplier_name) AS name_count,
       min(supplier_name) AS chosen_name
FROM product_master WHERE supplier_id IS NOT NULL AND supplier_name IS NOT NULL
GROUP BY supplier_id HAVING count(DISTINCT supplier_name) > 1
UNION ALL
SELECT 'store', store_id, count(DISTINCT store_name), min(store_name)
FROM product_master WHERE store_id IS NOT NULL AND store_name IS NOT NULL
GROUP BY store_id HAVING count(DISTINCT store_name) > 1"""

CUSTOMER_ATTRIBUTE_CHANGES_SQL = f"""WITH {_CLEAN},
pairs AS (SELECT customer_id, customer_name, gender, count(*) AS n FROM clean
          WHERE customer_id IS NOT NULL GROUP BY ALL),
latest AS (
  SELECT customer_id, customer_name, gender FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST,
             received_at DESC NULLS LAST, customer_name DESC NULLS LAST, gender DESC NULLS LAST) AS rn
    FROM clean WHERE customer_id IS NOT NULL)
  WHERE rn = 1)
SELECT p.customer_id, count(*) AS variants, sum(p.n) AS lines,
       any_value(l.customer_name) AS latest_name, any_value(l.gender) AS latest_gender
FROM pairs p JOIN latest l USING (customer_id)
GROUP BY p.customer_id HAVING count(*) > 1"""

REPEATED_TRANSACTIONS_SQL = """
SELECT order_id, order_date, product_id, customer_id, customer_name, gender, quantity, received_at,
       count(*) AS copies
FROM transaction_feed GROUP BY ALL HAVING count(*) > 1"""

PENDING_BY_PRODUCT_SQL = f"""WITH {_CLEAN}
SELECT product_id, count(*) AS pending_lines, CAST(sum(quantity) AS BIGINT) AS pending_units,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM clean
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM product_master)
GROUP BY product_id"""

CHECK_DOMAINS_SQL = f"""WITH {_ALL},
dimc AS ({DIM_CUSTOMER_SQL.replace('WITH ' + _CLEAN, '')}),
dimp AS (SELECT product_id, product_name FROM chosen),
dims AS ({DIM_STORE_SQL}),
dimu AS ({DIM_SUPPLIER_SQL})
SELECT 'customer_dimension' AS table_name, 'customer_name' AS column_name, customer_id AS key_value,
       customer_name AS value, CAST(length(customer_name) AS INTEGER) AS length
FROM dimc WHERE length(customer_name) > 255
UNION ALL SELECT 'customer_dimension', 'gender', customer_id, gender, length(gender) FROM dimc WHERE length(gender) > 10
UNION ALL SELECT 'product_dimension', 'product_name', product_id, product_name, length(product_name)
  FROM dimp WHERE length(product_name) > 255
UNION ALL SELECT 'store_dimension', 'store_name', store_id, store_name, length(store_name)
  FROM dims WHERE length(store_name) > 255
UNION ALL SELECT 'supplier_dimension', 'supplier_name', supplier_id, supplier_name, length(supplier_name)
  FROM dimu WHERE length(supplier_name) > 255
UNION ALL SELECT 'sales_fact', 'sale', transaction_id, CAST(exact_sale AS VARCHAR), NULL
  FROM fact WHERE abs(exact_sale) > 99999999.99"""

LATE_ARRIVALS_BY_YEAR_SQL = f"""WITH {_ALL}
SELECT CAST(year(order_date) AS INTEGER) AS sales_year, count(*) AS late_lines,
       CAST(sum(sale) AS DECIMAL(20,2)) AS late_sales,
       CAST(max(CAST(timezone('UTC', received_at) AS DATE) - order_date) AS INTEGER) AS max_lag_days
FROM enriched
WHERE order_id IS NOT NULL AND order_date IS NOT NULL
  AND CAST(timezone('UTC', received_at) AS DATE) - order_date > 7
GROUP BY 1"""

# Query name -> reference SQL over the raw inputs.
LOAD_SQL: dict[str, str] = {
    "late_arrivals_by_year": LATE_ARRIVALS_BY_YEAR_SQL,
    "clean_transactions": CLEAN_TRANSACTIONS_SQL,
    "clean_master_prices": CLEAN_MASTER_PRICES_SQL,
    "master_lookup": MASTER_LOOKUP_SQL,
    "enrich_transactions": ENRICH_TRANSACTIONS_SQL,
    "unmatched_transactions": UNMATCHED_TRANSACTIONS_SQL,
    "total_sale": TOTAL_SALE_SQL,
    "enriched_preview": ENRICHED_PREVIEW_SQL,
    "transaction_quarantine": TRANSACTION_QUARANTINE_SQL,
    "load_reconciliation": LOAD_RECONCILIATION_SQL,
    "master_conflicts": MASTER_CONFLICTS_SQL,
    "dim_order": DIM_ORDER_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_store": DIM_STORE_SQL,
    "dim_supplier": DIM_SUPPLIER_SQL,
    "dim_date": DIM_DATE_SQL,
    "fact_sales": FACT_SALES_SQL,
    "dimension_name_conflicts": DIMENSION_NAME_CONFLICTS_SQL,
    "customer_attribute_changes": CUSTOMER_ATTRIBUTE_CHANGES_SQL,
    "repeated_transactions": REPEATED_TRANSACTIONS_SQL,
    "pending_by_product": PENDING_BY_PRODUCT_SQL,
    "check_domains": CHECK_DOMAINS_SQL,
}


# --- merges into the existing warehouse ---------------------------------------------------

_NEW_CUSTOMERS = """
newc AS (
  SELECT customer_id, customer_name, gender FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST,
             received_at DESC NULLS LAST, customer_name DESC NULLS LAST, gender DESC NULLS LAST) AS rn
    FROM clean WHERE customer_id IS NOT NULL)
  WHERE rn = 1)"""

MERGE_CUSTOMER_DIMENSION_SQL = f"""WITH {_CLEAN}, {_NEW_CUSTOMERS.strip()}
SELECT * FROM customer_dimension
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM newc)
UNION ALL SELECT * FROM newc"""

MERGE_PRODUCT_DIMENSION_SQL = f"""WITH {_CLEAN_MASTER}, {_CHOSEN.strip()},
incoming AS (
  SELECT product_id, product_name, price AS product_price FROM chosen
  WHERE price_valid OR product_id NOT IN (SELECT product_id FROM product_dimension WHERE product_id IS NOT NULL))
SELECT * FROM product_dimension
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM incoming)
UNION ALL SELECT * FROM incoming"""

MERGE_STORE_DIMENSION_SQL = f"""
SELECT * FROM store_dimension
UNION ALL
SELECT * FROM ({DIM_STORE_SQL})
WHERE store_id NOT IN (SELECT store_id FROM store_dimension WHERE store_id IS NOT NULL)"""

MERGE_SUPPLIER_DIMENSION_SQL = f"""
SELECT * FROM supplier_dimension
UNION ALL
SELECT * FROM ({DIM_SUPPLIER_SQL})
WHERE supplier_id NOT IN (SELECT supplier_id FROM supplier_dimension WHERE supplier_id IS NOT NULL)"""

MERGE_ORDER_DIMENSION_SQL = f"""WITH {_ALL}
SELECT * FROM order_dimension
UNION ALL
SELECT DISTINCT order_id FROM fact
WHERE order_id NOT IN (SELECT order_id FROM order_dimension WHERE order_id IS NOT NULL)"""

_CALENDAR_ROW = """CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS order_date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       upper(dayname(d)) AS day_of_week, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year"""

_EXTENDED_DATES = f"""
dates_ext AS (
  SELECT * FROM date_dimension
  UNION ALL
  SELECT * FROM (
    SELECT {_CALENDAR_ROW}
    FROM (SELECT unnest(generate_series(
            (SELECT COALESCE((SELECT min(order_date) FROM date_dimension), (SELECT min(order_date) FROM fact))),
            (SELECT max(order_date) FROM fact), INTERVAL 1 DAY)) AS d))
  WHERE date_id NOT IN (SELECT date_id FROM date_dimension WHERE date_id IS NOT NULL))"""

EXTEND_DATE_DIMENSION_SQL = f"WITH {_ALL}, {_EXTENDED_DATES.strip()} SELECT * FROM dates_ext"

_MERGED_FACT = """
offs AS (SELECT order_id, max(transaction_id - order_id * 10000) AS m FROM sales_fact GROUP BY order_id),
merged AS (
  SELECT * FROM sales_fact
  UNION ALL
  SELECT f.transaction_id + COALESCE(o.m, 0), f.date_id, f.order_id, f.customer_id, f.product_id,
         f.store_id, f.supplier_id, f.sale
  FROM fact f LEFT JOIN offs o USING (order_id))"""

WAREHOUSE_INCREMENTAL_MERGE_SQL = f"WITH {_ALL}, {_MERGED_FACT.strip()} SELECT * FROM merged"

# --- stream results (final state once the whole feed is read) ---------------------------------

SCAN_TRANSACTIONS_SQL = "SELECT * FROM transaction_feed"

SCAN_MASTER_DATA_SQL = "SELECT * FROM product_master"

STREAM_SUPPLIER_PERFORMANCE_SQL = f"""WITH {_ALL}
SELECT f.supplier_id, s.supplier_name, CAST(year(f.order_date) AS INTEGER) AS sales_year,
       CAST(month(f.order_date) AS INTEGER) AS sales_month, CAST(sum(f.sale) AS DECIMAL(20,2)) AS monthly_sales
FROM fact f JOIN ({DIM_SUPPLIER_SQL}) s ON f.supplier_id = s.supplier_id
WHERE f.order_date IS NOT NULL
GROUP BY ALL"""

STREAM_STORE_ANALYSIS_SQL = f"""WITH {_ALL}
SELECT f.store_id, f.product_id, CAST(sum(f.sale) AS DECIMAL(20,2)) AS store_total
FROM fact f JOIN ({DIM_STORE_SQL}) s ON f.store_id = s.store_id JOIN chosen p ON f.product_id = p.product_id
GROUP BY ALL"""

STREAM_RETRY_UNMATCHED_SQL = f"""WITH {_CLEAN}, {_CLEAN_MASTER},
firsts AS (SELECT product_id, min(loaded_at) AS first_loaded FROM product_master GROUP BY product_id),
lines AS (
  SELECT c.*, greatest(c.received_at, f.first_loaded) AS t, row_number() OVER () AS line_id
  FROM clean c LEFT JOIN firsts f ON c.product_id = f.product_id),
picked AS (
  SELECT * FROM (
    SELECT l.line_id, m.product_name, m.price, m.price_valid, m.supplier_id, m.supplier_name, m.store_id,
           m.store_name, row_number() OVER (PARTITION BY l.line_id ORDER BY m.price_valid DESC,
             m.supplier_id ASC NULLS LAST, m.store_id ASC NULLS LAST, m.price ASC NULLS LAST,
             m.product_name ASC NULLS LAST, m.supplier_name ASC NULLS LAST, m.store_name ASC NULLS LAST) AS rn
    FROM lines l JOIN cm m ON l.product_id = m.product_id AND m.loaded_at <= l.t)
  WHERE rn = 1)
SELECT l.order_id, l.order_date, l.date_id, l.product_id, l.customer_id, l.customer_name, l.gender, l.quantity,
       l.received_at, l.date_valid, p.product_name, p.price, p.price_valid, p.supplier_id, p.supplier_name,
       p.store_id, p.store_name,
       TRY_CAST(CAST(l.quantity AS DECIMAL(10,0)) * p.price AS DECIMAL(10,2)) AS sale,
       CASE WHEN p.line_id IS NOT NULL THEN l.t END AS matched_at
FROM lines l LEFT JOIN picked p ON l.line_id = p.line_id"""

LOAD_SQL.update(
    {
        "scan_transactions": SCAN_TRANSACTIONS_SQL,
        "scan_master_data": SCAN_MASTER_DATA_SQL,
        "merge_customer_dimension": MERGE_CUSTOMER_DIMENSION_SQL,
        "merge_product_dimension": MERGE_PRODUCT_DIMENSION_SQL,
        "merge_store_dimension": MERGE_STORE_DIMENSION_SQL,
        "merge_supplier_dimension": MERGE_SUPPLIER_DIMENSION_SQL,
        "merge_order_dimension": MERGE_ORDER_DIMENSION_SQL,
        "extend_date_dimension": EXTEND_DATE_DIMENSION_SQL,
        "warehouse_incremental_merge": WAREHOUSE_INCREMENTAL_MERGE_SQL,
        "warehouse_batch_load": FACT_SALES_SQL,
        "warehouse_round_trip": FACT_SALES_SQL,
    }
)

# Stream and JDBC queries end in the same rows as these batch statements.
STREAM_SQL: dict[str, str] = {
}
