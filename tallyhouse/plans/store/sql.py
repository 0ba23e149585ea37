"""DuckDB reference queries that compute the store jobs' results from the input tables."""

_HISTORY = """
checked AS (
    SELECT f.*, CASE
        WHEN NOT coalesce(
            first_name <> '' AND last_name <> '' AND address <> '' AND city <> ''
            AND state_id <> '' AND zip <> '' AND prod_desc <> ''
            AND prod_id IS NOT NULL AND unit_price IS NOT NULL AND qty IS NOT NULL
            AND strftime(try_strptime(sold_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = sold_at,
            false) THEN 'malformed'
        WHEN NOT EXISTS (FROM master_lists m WHERE list_name = 'state' AND m.state_id = f.state_id)
            THEN 'state'
        WHEN NOT EXISTS (FROM master_lists m WHERE list_name = 'zip' AND m.zip = f.zip) THEN 'zip'
        WHEN NOT EXISTS (
            FROM master_lists m
            WHERE list_name = 'product' AND m.prod_id = f.prod_id
              AND m.prod_desc = f.prod_desc AND m.unit_price = f.unit_price) THEN 'product'
        END AS reason,
        row_number() OVER (ORDER BY {load_order}) AS seq
    FROM store_feed f
),
valid AS (
    SELECT * REPLACE (try_cast(sold_at AS TIMESTAMP) AS sold_at),
           year(try_cast(sold_at AS TIMESTAMP))::INT AS year,
           month(try_cast(sold_at AS TIMESTAMP))::INT AS month,
           min(seq) OVER (PARTITION BY first_name, last_name, address, zip) AS customer_seq,
           min(seq) OVER (PARTITION BY first_name, last_name, address, zip, sold_at) AS invoice_seq
    FROM checked WHERE reason IS NULL
),
zips AS (
    SELECT zip, city, state_id FROM checked WHERE coalesce(reason, 'product') = 'product'
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY seq) = 1
),
products AS (
    SELECT prod_id, prod_desc, unit_price FROM valid
    QUALIFY row_number() OVER (PARTITION BY prod_id ORDER BY seq) = 1
),
lines AS (
    SELECT v.* EXCLUDE (prod_desc, unit_price, city, state_id), p.prod_desc, p.unit_price,
           v.qty * p.unit_price AS cents,
           dense_rank() OVER (ORDER BY customer_seq) AS cust_id,
           dense_rank() OVER (ORDER BY invoice_seq) AS invoice_id,
           year * 12 + month = max(year * 12 + month) OVER () AS in_latest_month
    FROM valid v JOIN products p USING (prod_id)
    QUALIFY row_number() OVER (PARTITION BY invoice_seq, prod_id ORDER BY seq) = 1
),
customers AS (
    SELECT cust_id, first_name, last_name, address, zip, bool_or(in_latest_month) AS is_buyer
    FROM lines GROUP BY ALL
)
"""


def build_sales_history_ctes(load_order: str) -> str:
    """Build CTEs that validate and deduplicate the feed, keeping first rows by ``load_order``."""
    return _HISTORY.format(load_order=load_order)


SALES_HISTORY = build_sales_history_ctes("file_name, line_no")

STORE_FEED_REJECTS = f"""
WITH {SALES_HISTORY}
SELECT file_name, line_no, reason FROM checked WHERE reason IS NOT NULL
"""

STORE_FILE_REPORT = f"""
WITH {SALES_HISTORY}
SELECT c.file_name,
       count(*) AS rows_read,
       count(c.reason) AS rows_rejected,
       count(l.seq) AS rows_stored,
       count(*) FILTER (c.reason IS NULL AND l.seq IS NULL) AS rows_ignored,
       count(*) FILTER (l.seq = l.customer_seq) AS new_customers,
       count(*) FILTER (l.seq = l.invoice_seq) AS new_invoices
FROM checked c LEFT JOIN lines l ON c.seq = l.seq
GROUP BY c.file_name
"""

STORE_ZIP_TABLE = f"""
WITH {SALES_HISTORY}
SELECT zip, city, state_id,
       (SELECT min(state_name) FROM master_lists m
        WHERE list_name = 'state' AND m.state_id = zips.state_id) AS state_name
FROM zips
"""

STORE_CUSTOMER_IDS = f"""
WITH {SALES_HISTORY}
SELECT cust_id, first_name, last_name, address, zip FROM customers
"""

STORE_CONSTRAINT_AUDIT = """
WITH complete AS (FROM store_feed WHERE COLUMNS(* EXCLUDE (total)) IS NOT NULL)
SELECT 'not_null' AS rule_name,
       (SELECT count(*) FROM store_feed) - (SELECT count(*) FROM complete) AS violations
UNION ALL SELECT 'zip_key', count(*) FROM (
    SELECT zip FROM complete GROUP BY zip HAVING count(DISTINCT (city, state_id)) > 1)
UNION ALL SELECT 'product_key', count(*) FROM (
    SELECT prod_id FROM complete GROUP BY prod_id
    HAVING count(DISTINCT (prod_desc, unit_price)) > 1)
UNION ALL SELECT 'line_key', count(*) FROM (
    SELECT 1 FROM complete GROUP BY first_name, last_name, address, zip, sold_at, prod_id
    HAVING count(*) > 1)
UNION ALL SELECT 'state_ref', count(*) FROM complete c
    WHERE NOT EXISTS (FROM master_lists m WHERE list_name = 'state' AND m.state_id = c.state_id)
UNION ALL SELECT 'zip_ref', count(*) FROM complete c
    WHERE NOT EXISTS (FROM master_lists m WHERE list_name = 'zip' AND m.zip = c.zip)
UNION ALL SELECT 'product_ref', count(*) FROM complete c
    WHERE NOT EXISTS (FROM master_lists m WHERE list_name = 'product' AND m.prod_id = c.prod_id)
"""

MONTHLY_SALES_SUMMARY = f"""
WITH {SALES_HISTORY}
SELECT year, month,
       (sum(cents) // 100)::BIGINT AS sales,
       count(DISTINCT invoice_id) AS num_invoices,
       count(DISTINCT cust_id) AS num_customers,
       num_invoices / num_customers AS invoices_per_customer,
       sales / num_customers AS sales_per_customer,
       sales / num_invoices AS sales_per_invoice
FROM lines GROUP BY year, month ORDER BY year, month
"""

WAREHOUSE_MONTHLY_SALES = MONTHLY_SALES_SUMMARY

EXACT_MONTHLY_CUSTOMERS = f"""
WITH {SALES_HISTORY}
SELECT year, month, count(*) AS valid_rows,
       count(DISTINCT customer_seq) AS customers, count(DISTINCT invoice_seq) AS invoices
FROM valid GROUP BY year, month
"""

LOWEST_MONTH_PER_YEAR = f"""
WITH {SALES_HISTORY}
SELECT year, month, (sum(cents) // 100)::BIGINT AS sales FROM lines GROUP BY year, month
QUALIFY row_number() OVER (PARTITION BY year ORDER BY sales, month) = 1
ORDER BY year
"""

UNSOLD_PRODUCTS_BY_MONTH = f"""
WITH {SALES_HISTORY},
unsold AS (
    SELECT year, month, unnest((SELECT list(prod_id) FROM products)) AS prod_id
    FROM (SELECT DISTINCT year, month FROM valid)
    EXCEPT SELECT year, month, prod_id FROM valid
)
SELECT prod_id, prod_desc, unit_price / 100 AS unit_price, year, month
FROM unsold JOIN products USING (prod_id)
ORDER BY year, month, unit_price DESC, prod_id
"""

TOP_PRODUCTS = f"""
WITH {SALES_HISTORY}
SELECT prod_id, prod_desc, sum(qty)::BIGINT AS total_qty, sum(cents) / 100 AS total_sales
FROM lines GROUP BY prod_id, prod_desc ORDER BY sum(cents) DESC, prod_id LIMIT 5
"""

LAPSED_CUSTOMERS = f"""
WITH {SALES_HISTORY}
SELECT first_name, last_name, address, city, state_id, zip
FROM customers JOIN zips USING (zip) WHERE NOT is_buyer
ORDER BY first_name, last_name, address, zip
"""

LATEST_MONTH_BUYERS = f"""
WITH {SALES_HISTORY}
SELECT first_name, last_name, address, city, state_id, zip
FROM customers JOIN zips USING (zip) WHERE is_buyer
ORDER BY first_name, last_name, address, zip
"""

TOP_CUSTOMER_BASKET = f"""
WITH {SALES_HISTORY}
SELECT first_name, last_name, address, zip, prod_id, prod_desc,
       sum(qty)::BIGINT AS total_qty, sum(cents) / 100 AS total_sales
FROM lines
WHERE cust_id = (
    SELECT cust_id FROM lines GROUP BY cust_id ORDER BY sum(cents) DESC, cust_id LIMIT 1)
GROUP BY ALL ORDER BY total_sales DESC, prod_id
"""

NEVER_PURCHASED_PAIRS = f"""
WITH {SALES_HISTORY},
never AS (
    SELECT cust_id, unnest((SELECT list(prod_id) FROM products)) AS prod_id FROM customers
    EXCEPT SELECT cust_id, prod_id FROM lines
)
SELECT first_name, last_name, address, zip, prod_id, prod_desc
FROM never JOIN customers USING (cust_id) JOIN products USING (prod_id)
ORDER BY ALL
"""

LATEST_INVOICE_TOTALS = f"""
WITH {SALES_HISTORY}
SELECT first_name, last_name, address, zip, invoice_id, sum(cents) / 100 AS total_sales
FROM lines WHERE invoice_id IN (SELECT max(invoice_id) FROM lines GROUP BY cust_id)
GROUP BY ALL ORDER BY ALL
"""

SALES_BY_STATE = f"""
WITH {SALES_HISTORY}
SELECT state_id, sum(cents) / 100 AS total_sales FROM lines JOIN zips USING (zip)
GROUP BY state_id ORDER BY total_sales, state_id
"""

WEAKEST_STATE_GAPS = f"""
WITH {SALES_HISTORY},
recent AS (SELECT state_id, prod_id, cents FROM lines JOIN zips USING (zip) WHERE in_latest_month),
weakest AS (SELECT state_id FROM recent GROUP BY state_id ORDER BY sum(cents), state_id LIMIT 1)
SELECT prod_id, prod_desc, (FROM weakest) AS state_id FROM products
WHERE prod_id NOT IN (SELECT prod_id FROM recent JOIN weakest USING (state_id))
ORDER BY prod_id
"""

BUYERS_BY_STATE = f"""
WITH {SALES_HISTORY}
SELECT state_id, count(*) AS customers,
       count(*) FILTER (is_buyer) AS buyers, count(*) FILTER (NOT is_buyer) AS non_buyers
FROM customers JOIN zips USING (zip) GROUP BY state_id
"""
