"""Reference SQL (DuckDB dialect) for the cleaning, feed, load and stream
queries, used to test them.

The customer load has no SQL here: whether a batch is accepted depends on the
batches accepted before it, which plain SQL cannot state; its test replays the
batches one by one instead.
"""

from __future__ import annotations

from tillroll.plans.reports_sql import (
    AS_OF,
    CUR_CUSTOMERS,
    CUR_ORDERS,
    CUR_PRODUCTS,
    DAILY_SUMMARY_BODY,
)

INTEGER_TEXT = "'^ *[+-]?[0-9]+ *$'"
DECIMAL_TEXT = r"'^[+-]?[0-9]+(\.[0-9]{1,2})?$'"
DATE_TEXT = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"
TIMESTAMP_TEXT = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"

PARSE = {
    "long": lambda c: f"CASE WHEN regexp_matches({c}, {INTEGER_TEXT}) THEN TRY_CAST(trim({c}) AS BIGINT) END",
    "int": lambda c: f"CASE WHEN regexp_matches({c}, {INTEGER_TEXT}) THEN TRY_CAST(trim({c}) AS INTEGER) END",
    "decimal(10,2)": lambda c: f"CASE WHEN regexp_matches({c}, {DECIMAL_TEXT}) THEN TRY_CAST({c} AS DECIMAL(10,2)) END",
    "decimal(12,2)": lambda c: f"CASE WHEN regexp_matches({c}, {DECIMAL_TEXT}) THEN TRY_CAST({c} AS DECIMAL(12,2)) END",
    "date": lambda c: f"CASE WHEN regexp_matches({c}, {DATE_TEXT}) THEN TRY_CAST({c} AS DATE) END",
    "timestamp": lambda c: f"CASE WHEN regexp_matches({c}, {TIMESTAMP_TEXT}) THEN TRY_CAST({c} AS TIMESTAMP) END",
}

ORDER_KINDS = {"order_id": "long", "customer_id": "long", "product_id": "long", "quantity": "int",
               "unit_price": "decimal(10,2)", "total_amount": "decimal(12,2)", "order_date": "timestamp"}
ORDER_FEED_COLUMNS = ("order_id", "customer_id", "product_id", "quantity", "unit_price", "total_amount",
                      "order_date", "payment_method", "order_status")
ORDER_NOT_NULL = ("order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price", "total_amount")
ORDER_CHECKS = (("quantity", "<= 0"), ("unit_price", "<= 0"), ("total_amount", "<= 0"))
ORDER_LENGTHS = (("payment_method", 50), ("order_status", 50))

PRODUCT_KINDS = {"product_id": "long", "price": "decimal(10,2)", "cost": "decimal(10,2)", "stock_quantity": "int"}
PRODUCT_FEED_COLUMNS = ("product_id", "product_name", "category", "subcategory", "brand", "price", "cost",
                        "stock_quantity", "supplier")
PRODUCT_NOT_NULL = ("product_id", "product_name", "category", "price")
PRODUCT_CHECKS = (("price", "<= 0"), ("cost", "<= 0"), ("stock_quantity", "< 0"))
PRODUCT_LENGTHS = (("product_name", 255), ("category", 100), ("subcategory", 100), ("brand", 100),
                   ("supplier", 255))

CUSTOMER_KINDS = {"customer_id": "long", "age": "int", "registration_date": "date"}
CUSTOMER_FEED_COLUMNS = ("customer_id", "first_name", "last_name", "email", "phone", "city", "state", "pincode",
                         "registration_date", "age", "gender")
CUSTOMER_NOT_NULL = ("customer_id", "first_name", "last_name", "email")
CUSTOMER_CHECKS = (("age", "NOT BETWEEN 18 AND 120"),)
CUSTOMER_LENGTHS = (("first_name", 100), ("last_name", 100), ("city", 100), ("state", 100), ("email", 255),
                    ("phone", 20), ("pincode", 10), ("gender", 20))


def typed_lines(feed: str, kinds: dict[str, str], columns: tuple[str, ...], extra: str = "",
                distinct: bool = True) -> str:
    """Feed lines (a line delivered twice once, unless ``distinct`` is off)
    with typed columns (``t_<col>``), raw text kept, and a ``bad`` list of
    columns that did not parse, in parse order."""
    typed = ", ".join(f"{PARSE[k](c)} AS t_{c}" for c, k in kinds.items())
    bad = ", ".join(f"CASE WHEN {c} IS NOT NULL AND ({PARSE[k](c)}) IS NULL THEN '{c}' END" for c, k in kinds.items())
    plain = ", ".join(f"{c} AS t_{c}" for c in columns if c not in kinds)
    return (f"SELECT batch_id, line_no, {', '.join(columns)}{extra}, {typed}, {plain}, "
            f"list_filter([{bad}], lambda x: x IS NOT NULL) AS bad "
            f"FROM (SELECT {'DISTINCT ON (batch_id, line_no) ' if distinct else ''}* FROM {feed})")


def line_rules(kinds: dict[str, str], not_null: tuple[str, ...], checks, lengths) -> str:
    """The line's own violations: parse, not_null, check, length."""
    parse = "list_transform(bad, lambda x: 'parse:' || x)"
    nn = ", ".join(f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END" for c in not_null)
    ck = ", ".join(f"CASE WHEN t_{c} {test} THEN 'check:{c}' END" for c, test in checks)
    ln = ", ".join(f"CASE WHEN length({c}) > {n} THEN 'length:{c}' END" for c, n in lengths)
    parts = [parse] + [f"list_filter([{p}], lambda x: x IS NOT NULL)" for p in (nn, ck, ln) if p]
    return "list_concat(" + ", ".join(parts) + ")"


_ORDER_TYPED = typed_lines("purchase_feed", ORDER_KINDS, ORDER_FEED_COLUMNS, ", received_at")
_ORDER_ALL_LINES = typed_lines("purchase_feed", ORDER_KINDS, ORDER_FEED_COLUMNS, ", received_at", distinct=False)
_ORDER_RULES = line_rules(ORDER_KINDS, ORDER_NOT_NULL, ORDER_CHECKS, ORDER_LENGTHS)
_ORDER_STREAM_RULES = line_rules(ORDER_KINDS, ORDER_NOT_NULL, ORDER_CHECKS, ())

CONFORM_ORDER_FEED_SQL = f"""
WITH t AS ({_ORDER_ALL_LINES})
SELECT batch_id, line_no, t_order_id AS order_id, t_customer_id AS customer_id, t_product_id AS product_id,
       t_quantity AS quantity, t_unit_price AS unit_price, t_total_amount AS total_amount, t_order_date AS order_date,
       t_payment_method AS payment_method, t_order_status AS order_status, bad AS bad_columns
FROM t"""

ORDER_LINES = f"""
order_lines AS ({_ORDER_TYPED}),
order_checked AS (
  SELECT l.*, {_ORDER_RULES} AS own,
         count(*) OVER (PARTITION BY batch_id, t_order_id) AS same_key,
         t_customer_id IS NOT NULL AND t_customer_id NOT IN (SELECT customer_id FROM shoppers) AS no_customer,
         t_product_id IS NOT NULL AND t_product_id NOT IN (SELECT product_id FROM merchandise) AS no_product
  FROM order_lines l)"""

ENFORCE_ORDER_CONSTRAINTS_SQL = f"""
WITH {ORDER_LINES},
v AS (
  SELECT batch_id, line_no, order_id,
         list_concat(own, list_filter([
           CASE WHEN t_order_id IS NOT NULL AND same_key > 1 THEN 'duplicate_key' END,
           CASE WHEN no_customer THEN 'fk:customer_id' END,
           CASE WHEN no_product THEN 'fk:product_id' END], lambda x: x IS NOT NULL)) AS violations
  FROM order_checked)
SELECT * FROM v WHERE len(violations) > 0"""

_CUSTOMER_TYPED = typed_lines("shopper_feed", CUSTOMER_KINDS, CUSTOMER_FEED_COLUMNS)
_CUSTOMER_RULES = line_rules(CUSTOMER_KINDS, CUSTOMER_NOT_NULL, CUSTOMER_CHECKS, CUSTOMER_LENGTHS)

ENFORCE_CUSTOMER_CONSTRAINTS_SQL = f"""
WITH l AS ({_CUSTOMER_TYPED}),
ids AS (SELECT batch_id, email, count(DISTINCT t_customer_id) AS n_ids
        FROM l WHERE email IS NOT NULL GROUP BY batch_id, email),
c AS (
  SELECT l.*, {_CUSTOMER_RULES} AS own,
         count(*) OVER (PARTITION BY batch_id, t_customer_id) AS same_key,
         l.email IS NOT NULL AND l.t_customer_id IS NOT NULL AND (ids.n_ids > 1 OR EXISTS (
           SELECT 1 FROM shoppers s WHERE s.email = l.email AND s.customer_id <> l.t_customer_id))
           AS dup_email
  FROM l LEFT JOIN ids USING (batch_id, email)),
v AS (
  SELECT batch_id, line_no, customer_id,
         list_concat(own, list_filter([
           CASE WHEN t_customer_id IS NOT NULL AND same_key > 1 THEN 'duplicate_key' END,
           CASE WHEN dup_email THEN 'duplicate_email' END], lambda x: x IS NOT NULL)) AS violations
  FROM c)
SELECT * FROM v WHERE len(violations) > 0"""

_PRODUCT_TYPED = typed_lines("merchandise_feed", PRODUCT_KINDS, PRODUCT_FEED_COLUMNS)
_PRODUCT_RULES = line_rules(PRODUCT_KINDS, PRODUCT_NOT_NULL, PRODUCT_CHECKS, PRODUCT_LENGTHS)

LOAD_PRODUCT_BATCHES_SQL = f"""
WITH {CUR_PRODUCTS},
l AS ({_PRODUCT_TYPED}),
c AS (SELECT l.*, {_PRODUCT_RULES} AS own FROM l),
rejected AS (SELECT DISTINCT batch_id FROM c WHERE len(own) > 0),
winners AS (SELECT * FROM c WHERE batch_id NOT IN (SELECT batch_id FROM rejected)
            QUALIFY row_number() OVER (PARTITION BY t_product_id ORDER BY batch_id DESC, line_no DESC) = 1),
updated AS (
  SELECT w.t_product_id AS product_id, w.t_product_name AS product_name, w.t_category AS category,
         w.t_subcategory AS subcategory, w.t_brand AS brand, w.t_price AS price, w.t_cost AS cost,
         w.t_stock_quantity AS stock_quantity, w.t_supplier AS supplier,
         coalesce(b.created_at, {AS_OF}) AS created_at, coalesce(b.updated_at, {AS_OF}) AS updated_at
  FROM winners w LEFT JOIN cur_products b ON b.product_id = w.t_product_id)
SELECT * FROM cur_products WHERE product_id NOT IN (SELECT product_id FROM updated)
UNION ALL SELECT * FROM updated"""

LOAD_ORDERS_BODY = f"""
{ORDER_LINES},
rejected AS (SELECT DISTINCT batch_id FROM order_checked WHERE len(own) > 0 OR no_customer OR no_product),
inserted AS (
  SELECT t_order_id AS order_id, t_customer_id AS customer_id, t_product_id AS product_id,
         t_order_date AS order_date, t_quantity AS quantity, t_unit_price AS unit_price,
         t_total_amount AS total_amount, t_payment_method AS payment_method, t_order_status AS order_status,
         {AS_OF} AS created_at, {AS_OF} AS updated_at
  FROM order_checked
  WHERE batch_id NOT IN (SELECT batch_id FROM rejected)
    AND t_order_id NOT IN (SELECT order_id FROM cur_orders)
  QUALIFY row_number() OVER (PARTITION BY t_order_id ORDER BY batch_id, line_no) = 1),
merged_orders AS (SELECT * FROM cur_orders UNION ALL SELECT * FROM inserted)"""

LOAD_ORDER_BATCHES_SQL = f"WITH {CUR_ORDERS}, {LOAD_ORDERS_BODY} SELECT * FROM merged_orders"

INCREMENTAL_DAILY_REFRESH_SQL = f"""
WITH {CUR_ORDERS}, {LOAD_ORDERS_BODY},
delivered AS (SELECT * FROM merged_orders WHERE order_status = 'Delivered'), {DAILY_SUMMARY_BODY}
SELECT * FROM daily_sales_summary"""

STREAM_ACCEPTED = f"""
order_lines AS ({_ORDER_TYPED}),
stream_checked AS (SELECT l.*, {_ORDER_STREAM_RULES} AS own FROM order_lines l),
accepted AS (
  SELECT t_order_id AS order_id, t_customer_id AS customer_id, t_product_id AS product_id,
         t_order_date AS order_date, t_quantity AS quantity, t_unit_price AS unit_price,
         t_total_amount AS total_amount, t_payment_method AS payment_method, t_order_status AS order_status,
         received_at
  FROM stream_checked
  WHERE len(own) = 0 AND t_order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY t_order_id ORDER BY received_at, batch_id, line_no) = 1)"""

STREAM_ORDER_INGEST_SQL = f"WITH {STREAM_ACCEPTED} SELECT * FROM accepted"

STREAM_DAILY_REVENUE_SQL = f"""WITH {STREAM_ACCEPTED}
SELECT CAST(order_date AS DATE) AS sale_date, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM accepted WHERE order_status = 'Delivered' GROUP BY 1"""

STANDARDIZE_CUSTOMERS_SQL = """
SELECT customer_id,
       CASE WHEN first_name IS NOT NULL AND last_name IS NOT NULL THEN trim(first_name, ' ') ELSE first_name END
         AS first_name,
       CASE WHEN first_name IS NOT NULL AND last_name IS NOT NULL THEN trim(last_name, ' ') ELSE last_name END
         AS last_name,
       CASE WHEN first_name IS NOT NULL AND last_name IS NOT NULL THEN lower(email) ELSE email END AS email,
       phone, city, state, pincode, registration_date, age, gender, created_at, updated_at
FROM shoppers"""

FILL_NULLS_SQL = """
SELECT customer_id, coalesce(first_name, 'UNKNOWN') AS first_name, coalesce(last_name, 'UNKNOWN') AS last_name,
       coalesce(email, 'UNKNOWN') AS email, phone, city, state, pincode, registration_date, age, gender,
       created_at, updated_at
FROM shoppers"""

DROP_DUPLICATED_KEYS_SQL = """
SELECT * FROM purchases
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL
                                           GROUP BY order_id HAVING count(*) > 1)"""

DROP_INVALID_ORDERS_SQL = """
SELECT * FROM purchases WHERE NOT coalesce(total_amount < 0 OR quantity <= 0, false)"""

REPAIR_PRICES_SQL = """
SELECT product_id, product_name, category, subcategory, brand,
       CASE WHEN price <= 0 THEN CAST(1000.00 AS DECIMAL(10,2)) ELSE price END AS price,
       cost, stock_quantity, supplier, created_at, updated_at
FROM merchandise"""

CLAMP_FUTURE_DATES_SQL = f"""
SELECT order_id, customer_id, product_id,
       CASE WHEN order_date > {AS_OF} THEN {AS_OF} ELSE order_date END AS order_date,
       quantity, unit_price, total_amount, payment_method, order_status, created_at, updated_at
FROM purchases"""

CASCADE_DELETE_CUSTOMERS_SQL = """
SELECT * FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.email IS NULL AND s.customer_id = p.customer_id)"""

TRUNCATE_CUSTOMERS_SQL = """
SELECT 'customers' AS table_name, CAST(0 AS BIGINT) AS rows
UNION ALL SELECT 'orders', 0
UNION ALL SELECT 'products', (SELECT count(*) FROM merchandise)"""

APPEND_ORDER_ROWS_SQL = f"""
WITH t AS ({_ORDER_ALL_LINES})
SELECT * FROM purchases
UNION ALL
SELECT t_order_id, t_customer_id, t_product_id, t_order_date, t_quantity, t_unit_price, t_total_amount,
       t_payment_method, t_order_status, {AS_OF}, {AS_OF}
FROM t"""

VERIFY_LOAD_SQL = f"""
WITH {CUR_CUSTOMERS}, {CUR_PRODUCTS}, {CUR_ORDERS}
SELECT (SELECT count(*) FROM cur_customers) AS customers, (SELECT count(*) FROM cur_products) AS products,
       (SELECT count(*) FROM cur_orders) AS orders,
       (SELECT count(*) FROM cur_orders o WHERE o.customer_id IS NULL
          OR NOT EXISTS (SELECT 1 FROM cur_customers c WHERE c.customer_id = o.customer_id))
         AS orphan_customer_orders,
       (SELECT count(*) FROM cur_orders o WHERE o.product_id IS NULL
          OR NOT EXISTS (SELECT 1 FROM cur_products p WHERE p.product_id = o.product_id))
         AS orphan_product_orders,
       CAST(coalesce((SELECT sum(total_amount) FROM cur_orders), 0) AS DECIMAL(22,2)) AS total_revenue"""

EXPORT_TABLES_CSV_SQL = f"""
WITH {CUR_CUSTOMERS}, {CUR_PRODUCTS}, {CUR_ORDERS}
SELECT 'customers.csv' AS file_name, (SELECT count(*) FROM cur_customers) AS rows
UNION ALL SELECT 'products.csv', (SELECT count(*) FROM cur_products)
UNION ALL SELECT 'orders.csv', (SELECT count(*) FROM cur_orders)"""

SNAPSHOT_CURRENT_TABLES_SQL = f"""
WITH {CUR_CUSTOMERS}, {CUR_PRODUCTS}, {CUR_ORDERS}
SELECT 'customers' AS table_name, (SELECT count(*) FROM cur_customers) AS rows
UNION ALL SELECT 'products', (SELECT count(*) FROM cur_products)
UNION ALL SELECT 'orders', (SELECT count(*) FROM cur_orders)"""
