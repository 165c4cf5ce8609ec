"""Reference SQL (DuckDB dialect) for the quality, anomaly and profile queries,
used to test them.  Rule names and texts are the ones the library reports."""

from __future__ import annotations

from tillroll.plans.reports_sql import (
    AS_OF,
    CUSTOMER_SUMMARY_SQL,
    DAILY_SALES_SUMMARY_SQL,
    MONTHLY_SALES_SUMMARY_SQL,
    PRODUCT_SUMMARY_SQL,
    CUR_CUSTOMERS,
    CUR_ORDERS,
    CUR_PRODUCTS,
    CUSTOMER_SUMMARY_BODY,
    CUSTOMER_SUMMARY_CTE,
    DAILY_SUMMARY_CTE,
    DELIVERED,
    exact_r2,
)
from tillroll.schemas import BASE_TABLES, NOT_NULL_COLUMNS

# rule id, check name, severity -- as the rule suite names them
RULES = [
    (1, "customers.email is not NULL", "ERROR"),
    (2, "customers.customer_id is not NULL", "ERROR"),
    (3, "products.product_name is not NULL", "ERROR"),
    (4, "products.price is not NULL", "ERROR"),
    (5, "orders.order_id is not NULL", "ERROR"),
    (6, "orders.total_amount is not NULL", "ERROR"),
    (7, "customers.age between 18 and 120", "ERROR"),
    (8, "products.price above 0", "ERROR"),
    (9, "orders.total_amount above 0", "ERROR"),
    (10, "orders.quantity above 0", "ERROR"),
    (11, "customers.email well formed", "ERROR"),
    (12, "orders.order_date not in the future", "ERROR"),
    (13, "orders reference a customer", "ERROR"),
    (14, "orders reference a product", "ERROR"),
    (15, "order totals match list price within 1%", "WARNING"),
    (16, "Delivered buyers match customer summary rows", "WARNING"),
    (17, "customers.customer_id unique", "ERROR"),
    (18, "products.product_id unique", "ERROR"),
    (19, "orders.order_id unique", "ERROR"),
    (20, "customers.email unique", "ERROR"),
]

_META = ", ".join(f"({i}, '{name}', '{sev}')" for i, name, sev in RULES)

RULE_COUNTS = f"""
{CUR_CUSTOMERS}, {CUR_ORDERS}, {DELIVERED}, {CUSTOMER_SUMMARY_BODY},
c AS (SELECT count_if(email IS NULL) AS r1, count_if(customer_id IS NULL) AS r2,
             count_if(age < 18 OR age > 120) AS r7, count_if(email NOT LIKE '%@%.%') AS r11,
             count(*) - count(DISTINCT customer_id) AS r17, count(*) - count(DISTINCT email) AS r20 FROM shoppers),
p AS (SELECT count_if(product_name IS NULL) AS r3, count_if(price IS NULL) AS r4, count_if(price <= 0) AS r8,
             count(*) - count(DISTINCT product_id) AS r18 FROM merchandise),
o AS (SELECT count_if(order_id IS NULL) AS r5, count_if(total_amount IS NULL) AS r6,
             count_if(total_amount <= 0) AS r9, count_if(quantity <= 0) AS r10,
             count_if(order_date > {AS_OF}) AS r12, count(*) - count(DISTINCT order_id) AS r19 FROM purchases),
x AS (SELECT
  (SELECT count(*) FROM purchases WHERE customer_id IS NULL
      OR customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)) AS r13,
  (SELECT count(*) FROM purchases WHERE product_id IS NULL
      OR product_id NOT IN (SELECT product_id FROM merchandise WHERE product_id IS NOT NULL)) AS r14,
  (SELECT count(*) FROM purchases o JOIN merchandise m ON o.product_id = m.product_id
      WHERE abs(o.total_amount - o.quantity * m.price) > o.quantity * m.price * 0.01) AS r15,
  abs((SELECT count(DISTINCT customer_id) FROM purchases WHERE order_status = 'Delivered')
      - (SELECT count(*) FROM customer_summary)) AS r16),
counts AS (
  SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20]) AS rule_id,
         unnest([r1, r2, r3, r4, r5, r6, r7, r8, r9, r10, r11, r12, r13, r14, r15, r16, r17, r18, r19, r20])
           AS actual
  FROM c, p, o, x),
meta(rule_id, check_name, severity) AS (VALUES {_META}),
checks AS (
  SELECT CAST(m.rule_id AS INTEGER) AS rule_id, m.check_name, m.severity,
         CASE WHEN actual = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(0 AS BIGINT) AS expected,
         CAST(actual AS BIGINT) AS actual
  FROM meta m JOIN counts USING (rule_id))"""

RUN_CHECKS_SQL = f"WITH {RULE_COUNTS} SELECT * FROM checks ORDER BY rule_id"
CHECK_COMPLETENESS_SQL = f"WITH {RULE_COUNTS} SELECT rule_id, actual, status FROM checks WHERE rule_id <= 6"
CHECK_VALIDITY_SQL = f"WITH {RULE_COUNTS} SELECT rule_id, actual, status FROM checks WHERE rule_id BETWEEN 7 AND 12"
CHECK_CONSISTENCY_SQL = (f"WITH {RULE_COUNTS} SELECT rule_id, severity, actual, status FROM checks "
                         f"WHERE rule_id BETWEEN 13 AND 16")
CHECK_UNIQUENESS_SQL = f"WITH {RULE_COUNTS} SELECT rule_id, actual, status FROM checks WHERE rule_id >= 17"

PASS_RATE_GRADE_SQL = f"""WITH {RULE_COUNTS},
t AS (SELECT count(*) AS total_checks, count_if(status = 'PASS') AS passed FROM checks)
SELECT CAST(total_checks AS BIGINT) AS total_checks, CAST(passed AS BIGINT) AS passed,
       CAST(total_checks - passed AS BIGINT) AS failed,
       CAST(coalesce({exact_r2('passed * 100', 'total_checks')}, 0) AS DECIMAL(10,2)) AS pass_rate,
       CASE WHEN {exact_r2('passed * 100', 'total_checks')} = 100 THEN 'A+ (Excellent)'
            WHEN {exact_r2('passed * 100', 'total_checks')} >= 95 THEN 'A (Very Good)'
            WHEN {exact_r2('passed * 100', 'total_checks')} >= 90 THEN 'B (Good)'
            WHEN {exact_r2('passed * 100', 'total_checks')} >= 80 THEN 'C (Acceptable)'
            ELSE 'F (Needs Attention)' END AS grade
FROM t"""

DIMENSION_SCORES_SQL = f"""WITH {RULE_COUNTS},
v AS (SELECT sum(CASE WHEN rule_id <= 6 THEN actual END) AS comp,
             sum(CASE WHEN rule_id BETWEEN 7 AND 12 THEN actual END) AS val,
             sum(CASE WHEN rule_id BETWEEN 13 AND 15 THEN actual END) AS cons FROM checks),
s AS (SELECT comp, val, cons,
             CASE WHEN comp = 0 THEN 100 ELSE 95 END AS sc, CASE WHEN val = 0 THEN 100 ELSE 95 END AS sv,
             CASE WHEN cons = 0 THEN 100 ELSE 99 END AS sn FROM v),
ov AS (SELECT *, CAST((sc + sv + sn + 100) / 4.0 AS DECIMAL(6,2)) AS overall FROM s)
SELECT 'completeness' AS dimension, CAST(comp AS BIGINT) AS violations, CAST(sc AS DECIMAL(6,2)) AS score,
       CAST(NULL AS VARCHAR) AS grade FROM ov
UNION ALL SELECT 'validity', val, sv, NULL FROM ov
UNION ALL SELECT 'consistency', cons, sn, NULL FROM ov
UNION ALL SELECT 'uniqueness', NULL, 100, NULL FROM ov
UNION ALL SELECT 'overall', comp + val + cons, overall,
       CASE WHEN overall >= 99 THEN 'A+ (Excellent)' WHEN overall >= 95 THEN 'A (Very Good)'
            WHEN overall >= 90 THEN 'B (Good)' WHEN overall >= 80 THEN 'C (Acceptable)'
            ELSE 'F (Needs Attention)' END FROM ov"""

VALIDATION_GATE_SQL = f"""WITH {RULE_COUNTS},
req AS (SELECT (SELECT count(*) FROM merchandise WHERE product_id IS NULL) AS pid),
g AS (SELECT
  sum(CASE WHEN rule_id IN (1, 2, 4, 5, 6) THEN actual END) + (SELECT pid FROM req) AS required_fields,
  sum(CASE WHEN rule_id IN (7, 8, 9) THEN actual END) AS data_types,
  sum(CASE WHEN rule_id IN (13, 14) THEN actual END) AS foreign_keys,
  sum(CASE WHEN rule_id BETWEEN 17 AND 20 THEN actual END) AS uniqueness FROM checks),
rows AS (
  SELECT 'required_fields' AS group_name, CAST(required_fields AS BIGINT) AS violations FROM g
  UNION ALL SELECT 'data_types', data_types FROM g
  UNION ALL SELECT 'foreign_keys', foreign_keys FROM g
  UNION ALL SELECT 'uniqueness', uniqueness FROM g)
SELECT group_name, violations, violations = 0 AS passed,
       (SELECT bool_and(violations = 0) FROM rows) AS overall_passed
FROM rows"""

NULL_ISSUES_BODY = """
nc AS (SELECT count(*) AS n, count_if(email IS NULL) AS email, count_if(first_name IS NULL) AS first_name,
              count_if(last_name IS NULL) AS last_name FROM shoppers),
np AS (SELECT count(*) AS n, count_if(product_name IS NULL) AS product_name, count_if(price IS NULL) AS price
       FROM merchandise),
no AS (SELECT count(*) AS n, count_if(customer_id IS NULL) AS customer_id,
              count_if(total_amount IS NULL) AS total_amount FROM purchases),
null_counts AS (
  SELECT 'customers' AS table_name, 'email' AS column_name, email AS k, n FROM nc
  UNION ALL SELECT 'customers', 'first_name', first_name, n FROM nc
  UNION ALL SELECT 'customers', 'last_name', last_name, n FROM nc
  UNION ALL SELECT 'products', 'product_name', product_name, n FROM np
  UNION ALL SELECT 'products', 'price', price, n FROM np
  UNION ALL SELECT 'orders', 'customer_id', customer_id, n FROM no
  UNION ALL SELECT 'orders', 'total_amount', total_amount, n FROM no),
nulls AS (
  SELECT 'Null Values' AS issue_type, table_name, column_name, CAST(k AS BIGINT) AS null_count,
         CAST(k * 100.0 / n AS DOUBLE) AS percentage,
         CASE WHEN k > 100 THEN 'CRITICAL' ELSE 'WARNING' END AS severity,
         CASE WHEN table_name = 'customers' THEN 'fill_nulls' ELSE 'review source rows' END AS fix
  FROM null_counts WHERE k > 0)"""

NULL_ISSUES_SQL = f"WITH {NULL_ISSUES_BODY} SELECT * FROM nulls"

DUPLICATE_ISSUES_KEYS = """
dups AS (
  SELECT 'customers' AS table_name, 'customer_id' AS column_name,
         (SELECT count(*) FROM (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL
                                GROUP BY customer_id HAVING count(*) > 1)) AS k
  UNION ALL SELECT 'products', 'product_id',
         (SELECT count(*) FROM (SELECT product_id FROM merchandise WHERE product_id IS NOT NULL
                                GROUP BY product_id HAVING count(*) > 1))
  UNION ALL SELECT 'orders', 'order_id',
         (SELECT count(*) FROM (SELECT order_id FROM purchases WHERE order_id IS NOT NULL
                                GROUP BY order_id HAVING count(*) > 1)))"""

DUPLICATE_ISSUES_SQL = f"""WITH {DUPLICATE_ISSUES_KEYS}
SELECT 'Duplicate Records' AS issue_type, table_name, column_name, CAST(k AS BIGINT) AS count,
       CAST(0 AS DECIMAL(10,2)) AS percentage, 'CRITICAL' AS severity
FROM dups WHERE k > 0"""

VALUE_ISSUES_BODY = f"""
vals AS (
  SELECT 'Negative Order Amounts' AS issue_type, (SELECT count_if(total_amount < 0) FROM purchases) AS k,
         'CRITICAL' AS severity
  UNION ALL SELECT 'Invalid Product Prices', (SELECT count_if(price <= 0) FROM merchandise), 'CRITICAL'
  UNION ALL SELECT 'Zero/Negative Quantities', (SELECT count_if(quantity <= 0) FROM purchases), 'CRITICAL'
  UNION ALL SELECT 'Future Order Dates', (SELECT count_if(order_date > {AS_OF}) FROM purchases), 'WARNING')"""

VALUE_ISSUES_SQL = f"""WITH {VALUE_ISSUES_BODY}
SELECT issue_type, CAST(k AS BIGINT) AS count, CAST(0 AS DECIMAL(10,2)) AS percentage, severity
FROM vals WHERE k > 0"""

ISSUES = f"""{DUPLICATE_ISSUES_KEYS}, {VALUE_ISSUES_BODY},
{NULL_ISSUES_BODY},
issues AS (
  SELECT severity FROM nulls
  UNION ALL SELECT 'CRITICAL' FROM dups WHERE k > 0
  UNION ALL SELECT severity FROM vals WHERE k > 0),
score AS (
  SELECT CAST(count_if(severity = 'CRITICAL') AS BIGINT) AS critical_issues,
         CAST(count_if(severity = 'WARNING') AS BIGINT) AS warning_issues,
         CAST(count(*) AS BIGINT) AS total_issues,
         CAST(greatest(0, 100 - 5 * count_if(severity = 'CRITICAL') - 2 * count_if(severity = 'WARNING'))
              AS INTEGER) AS quality_score
  FROM issues)"""

ISSUE_SCORE_SQL = f"""WITH {ISSUES}
SELECT critical_issues, warning_issues, total_issues, quality_score,
       CASE WHEN quality_score >= 95 THEN 'A+ (Excellent)' WHEN quality_score >= 90 THEN 'A (Very Good)'
            WHEN quality_score >= 80 THEN 'B (Good)' ELSE 'C (Needs Attention)' END AS grade
FROM score"""

HIGH_VALUE_BODY = f"""
{CUR_ORDERS},
hv_stats AS (SELECT avg(CAST(total_amount AS DOUBLE)) AS m, stddev_samp(CAST(total_amount AS DOUBLE)) AS sd
             FROM cur_orders),
high_value AS (
  SELECT order_id, total_amount AS amount, customer_id, 'Manual review required' AS action
  FROM cur_orders, hv_stats WHERE CAST(total_amount AS DOUBLE) > m + 3 * sd
  ORDER BY total_amount DESC, order_id LIMIT 10)"""

HIGH_VALUE_ORDERS_SQL = f"WITH {HIGH_VALUE_BODY} SELECT * FROM high_value"

QUALITY_SCORECARD_SQL = f"""WITH {ISSUES}, {HIGH_VALUE_BODY}
SELECT s.quality_score,
       CASE WHEN quality_score >= 95 THEN 'A+ (Excellent)' WHEN quality_score >= 90 THEN 'A (Very Good)'
            WHEN quality_score >= 80 THEN 'B (Good)' ELSE 'C (Needs Attention)' END AS grade,
       s.total_issues, s.critical_issues, (SELECT count(*) FROM high_value) AS anomaly_count,
       (SELECT count(*) FROM shoppers) AS customers, (SELECT count(*) FROM merchandise) AS products,
       (SELECT count(*) FROM purchases) AS orders, 100 AS completeness_score, 99 AS consistency_score,
       CASE WHEN s.critical_issues > 0 THEN 85 ELSE 100 END AS validity_score,
       CASE WHEN (SELECT count(*) FROM dups WHERE k > 0) > 0 THEN 80 ELSE 100 END AS uniqueness_score
FROM score s"""

INPUT_PREFLIGHT_SQL = """
SELECT CAST([] AS VARCHAR[]) AS missing, (SELECT count(*) FROM shoppers) AS customers,
       (SELECT count(*) FROM merchandise) AS products, (SELECT count(*) FROM purchases) AS orders,
       (SELECT count(*) - count(DISTINCT customer_id) FROM shoppers) AS duplicate_customer_ids, 'PASS' AS status"""


def _zscore(source: str, column: str, threshold: float, select: str) -> str:
    return f"""
z_stats AS (SELECT avg(CAST({column} AS DOUBLE)) AS m, stddev_samp(CAST({column} AS DOUBLE)) AS sd FROM {source}),
z AS (SELECT {select}, abs(CAST({column} AS DOUBLE) - m) / sd AS z_score FROM {source}, z_stats WHERE sd > 0)
SELECT * FROM z WHERE z_score > {threshold}"""


ORDER_AMOUNT_ANOMALIES_SQL = (f"WITH {CUR_ORDERS}, {DELIVERED}, " + _zscore(
    "delivered", "total_amount", 3.0,
    "order_id, customer_id, product_id, total_amount, quantity, order_date"))

CUSTOMER_SPEND_ANOMALIES_SQL = (f"{CUSTOMER_SUMMARY_CTE}, " + _zscore(
    "customer_summary", "total_spent", 2.5, "customer_id, customer_name, total_spent, total_orders"))

DAILY_SALES_ANOMALIES_SQL = (f"{DAILY_SUMMARY_CTE}, " + _zscore(
    "daily_sales_summary", "total_revenue", 2.0, "sale_date, total_revenue, total_orders"))

ZSCORE_OUTLIERS_SQL = "WITH " + _zscore("purchases", "unit_price", 3.0, "purchases.*")

QUANTITY_ANOMALIES_SQL = f"""
WITH {CUR_PRODUCTS}, {CUR_ORDERS}, {DELIVERED}
SELECT d.order_id, d.customer_id, d.product_id, p.product_name, d.quantity, d.total_amount, d.order_date
FROM delivered d JOIN cur_products p ON d.product_id = p.product_id
WHERE d.quantity > 5"""

BUSINESS_RULE_VIOLATIONS_SQL = f"""{CUSTOMER_SUMMARY_CTE}
SELECT 1 AS rule_id, 'Delivered orders above 200,000' AS rule_name,
       (SELECT count(*) FROM cur_orders WHERE order_status = 'Delivered' AND total_amount > 200000) AS violations
UNION ALL SELECT 2, 'Customers with more than 20 Delivered orders',
       (SELECT count(*) FROM customer_summary WHERE total_orders > 20)
UNION ALL SELECT 3, 'Orders with a total of 0', (SELECT count(*) FROM cur_orders WHERE total_amount = 0)"""


def _profile(name: str, source: str, columns: list[tuple[str, str]], not_null: set[str]) -> str:
    rows = []
    for i, (c, dtype) in enumerate(columns):
        rows.append(
            f"SELECT '{name}' AS table_name, '{c}' AS column_name, {i + 1} AS position, "
            f"'{dtype}' AS data_type, {str(c not in not_null).lower()} AS nullable, "
            f"count(*) AS row_count, count(DISTINCT {c}) AS unique_values, count_if({c} IS NULL) AS null_count, "
            f"CAST(coalesce({exact_r2(f'count_if({c} IS NULL) * 100', 'count(*)')}, 0) AS DECIMAL(10,2)) "
            f"AS null_percentage FROM {source}")
    return "\nUNION ALL ".join(rows)


def _profile_table(spec) -> str:
    return _profile(spec.name, spec.stored, [(f.name, f.dataType.simpleString()) for f in spec.schema.fields],
                    NOT_NULL_COLUMNS[spec.name])


PROFILE_TABLE_SQL = "\nUNION ALL ".join(_profile_table(spec) for spec in BASE_TABLES)

# Column types of the four summaries, as Spark names them.
SUMMARY_COLUMNS = {
    "customer_summary": [("customer_id", "bigint"), ("customer_name", "string"), ("email", "string"),
                         ("city", "string"), ("state", "string"), ("total_orders", "bigint"),
                         ("total_spent", "decimal(22,2)"), ("avg_order_value", "double"),
                         ("first_purchase_date", "timestamp_ntz"), ("last_purchase_date", "timestamp_ntz"),
                         ("days_since_last_order", "int"), ("unique_products_purchased", "bigint"),
                         ("customer_status", "string"), ("last_updated", "timestamp_ntz")],
    "product_summary": [("product_id", "bigint"), ("product_name", "string"), ("category", "string"),
                        ("brand", "string"), ("price", "decimal(10,2)"), ("times_sold", "bigint"),
                        ("total_orders", "bigint"), ("total_units_sold", "bigint"),
                        ("total_revenue", "decimal(22,2)"), ("unique_customers", "bigint"),
                        ("profit_margin_pct", "decimal(22,2)"), ("last_updated", "timestamp_ntz")],
    "daily_sales_summary": [("sale_date", "date"), ("total_orders", "bigint"), ("unique_customers", "bigint"),
                            ("total_revenue", "decimal(22,2)"), ("avg_order_value", "decimal(22,2)"),
                            ("total_units", "bigint"), ("last_updated", "timestamp_ntz")],
    "monthly_sales_summary": [("month", "date"), ("total_orders", "bigint"), ("unique_customers", "bigint"),
                              ("total_revenue", "decimal(22,2)"), ("avg_order_value", "decimal(22,2)"),
                              ("total_units", "bigint"), ("prev_month_revenue", "decimal(22,2)"),
                              ("mom_growth_pct", "decimal(22,2)"), ("last_updated", "timestamp_ntz")],
}
_SUMMARY_SQL = {"customer_summary": CUSTOMER_SUMMARY_SQL, "product_summary": PRODUCT_SUMMARY_SQL,
                "daily_sales_summary": DAILY_SALES_SUMMARY_SQL, "monthly_sales_summary": MONTHLY_SALES_SUMMARY_SQL}

PROFILE_ALL_TABLES_SQL = "\nUNION ALL ".join(
    [PROFILE_TABLE_SQL] + [_profile(name, f"({_SUMMARY_SQL[name]})", cols, set())
                           for name, cols in SUMMARY_COLUMNS.items()])


def _numeric(spec) -> str:
    rows = []
    for field in spec.schema.fields:
        c, t = field.name, field.dataType.simpleString()
        if not (t in ("bigint", "int") or t.startswith("decimal")):
            continue
        rows.append(
            f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, "
            f"CAST(coalesce({exact_r2(f'count(DISTINCT {c}) * 100', 'count(*)')}, 0) AS DECIMAL(10,2)) "
            f"AS uniqueness_pct, CAST(min({c}) AS DECIMAL(38,2)) AS min_value, "
            f"CAST(max({c}) AS DECIMAL(38,2)) AS max_value, "
            f"CAST({exact_r2(f'sum(CAST({c} AS DECIMAL(38,2)))', f'count({c})')} AS DECIMAL(38,2)) AS mean_value "
            f"FROM {spec.stored}")
    return "\nUNION ALL ".join(rows)


PROFILE_NUMERIC_SQL = "\nUNION ALL ".join(_numeric(spec) for spec in BASE_TABLES)


def _top_values(spec) -> str:
    rows = []
    for field in spec.schema.fields:
        c, t = field.name, field.dataType.simpleString()
        if t not in ("string", "date", "timestamp_ntz", "timestamp"):
            continue
        rows.append(f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value "
                    f"FROM {spec.stored} WHERE {c} IS NOT NULL")
    return "\nUNION ALL ".join(rows)


PROFILE_TOP_VALUES_SQL = f"""
WITH cells AS ({" UNION ALL ".join(_top_values(spec) for spec in BASE_TABLES)}),
counted AS (SELECT table_name, column_name, value, count(*) AS count FROM cells GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY count DESC, value ASC) AS rank
           FROM counted)
SELECT table_name, column_name, CAST(rank AS INTEGER) AS rank, value, CAST(count AS BIGINT) AS count
FROM ranked WHERE rank <= 5"""


def _completeness(spec) -> str:
    filled = " + ".join(f"count({f.name})" for f in spec.schema.fields)
    n = len(spec.schema.fields)
    return (f"SELECT '{spec.name}' AS table_name, count(*) AS row_count, {n} AS column_count, "
            f"CAST(coalesce({exact_r2(f'({filled}) * 100', f'count(*) * {n}')}, 0) AS DECIMAL(10,2)) "
            f"AS completeness_pct FROM {spec.stored}")


PROFILE_COMPLETENESS_SQL = "\nUNION ALL ".join(_completeness(spec) for spec in BASE_TABLES)

ANOMALY_COUNTS = f"""
{CUR_CUSTOMERS}, {CUR_PRODUCTS}, {CUR_ORDERS}, {DELIVERED}, {CUSTOMER_SUMMARY_BODY},
daily AS (SELECT CAST(order_date AS DATE) AS d, sum(total_amount) AS r FROM delivered GROUP BY 1),
a1 AS (SELECT count(*) AS n FROM delivered, (SELECT avg(CAST(total_amount AS DOUBLE)) m,
         stddev_samp(CAST(total_amount AS DOUBLE)) sd FROM delivered) s
       WHERE sd > 0 AND abs(CAST(total_amount AS DOUBLE) - m) / sd > 3.0),
a2 AS (SELECT count(*) AS n FROM delivered d JOIN cur_products p USING (product_id) WHERE d.quantity > 5),
a3 AS (SELECT count(*) AS n FROM customer_summary, (SELECT avg(CAST(total_spent AS DOUBLE)) m,
         stddev_samp(CAST(total_spent AS DOUBLE)) sd FROM customer_summary) s
       WHERE sd > 0 AND abs(CAST(total_spent AS DOUBLE) - m) / sd > 2.5),
a4 AS (SELECT count(*) AS n FROM daily, (SELECT avg(CAST(coalesce(r, 0) AS DOUBLE)) m,
         stddev_samp(CAST(coalesce(r, 0) AS DOUBLE)) sd FROM daily) s
       WHERE sd > 0 AND abs(CAST(coalesce(r, 0) AS DOUBLE) - m) / sd > 2.0),
rules AS (SELECT (CASE WHEN (SELECT count(*) FROM delivered WHERE total_amount > 200000) > 0 THEN 1 ELSE 0 END)
               + (CASE WHEN (SELECT count(*) FROM customer_summary WHERE total_orders > 20) > 0 THEN 1 ELSE 0 END)
               + (CASE WHEN (SELECT count(*) FROM cur_orders WHERE total_amount = 0) > 0 THEN 1 ELSE 0 END) AS n)"""

ANOMALY_SUMMARY_SQL = f"""WITH {ANOMALY_COUNTS},
fired AS (
  SELECT string_agg(name, ', ' ORDER BY name) AS names FROM (
    SELECT 'Delivered orders above 200,000' AS name WHERE (SELECT count(*) FROM delivered WHERE total_amount > 200000) > 0
    UNION ALL SELECT 'Customers with more than 20 Delivered orders'
      WHERE (SELECT count(*) FROM customer_summary WHERE total_orders > 20) > 0
    UNION ALL SELECT 'Orders with a total of 0' WHERE (SELECT count(*) FROM cur_orders WHERE total_amount = 0) > 0)),
found AS (
  SELECT 'Order Amount Outliers' AS type, n AS count, 'INFO' AS severity,
         'Delivered order amounts beyond 3 standard deviations' AS details FROM a1
  UNION ALL SELECT 'High Quantity Orders', n, 'INFO', 'Delivered orders with more than 5 units' FROM a2
  UNION ALL SELECT 'High-Value Customers', n, 'INFO', 'Customer spend beyond 2.5 standard deviations' FROM a3
  UNION ALL SELECT 'Daily Sales Spikes', n, 'INFO', 'Daily revenue beyond 2 standard deviations' FROM a4
  UNION ALL SELECT 'Business Rule Violations', n, 'WARNING', (SELECT names FROM fired) FROM rules)
SELECT type, CAST(count AS BIGINT) AS count, severity, details FROM found WHERE count > 0"""

QUALITY_TREND_SQL = """
WITH faults AS (
  SELECT 'customers' AS table_name, created_at::DATE AS day,
         coalesce(email IS NULL OR customer_id IS NULL OR age < 18 OR age > 120 OR email NOT LIKE '%@%.%', false) AS bad
  FROM shoppers
  UNION ALL
  SELECT 'products', created_at::DATE, coalesce(product_name IS NULL OR price IS NULL OR price <= 0, false) FROM merchandise
  UNION ALL
  SELECT 'orders', created_at::DATE,
         coalesce(order_id IS NULL OR total_amount IS NULL OR total_amount <= 0 OR quantity <= 0
                  OR order_date > TIMESTAMP '2024-06-30'
                  OR NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = p.customer_id)
                  OR NOT EXISTS (SELECT 1 FROM merchandise m WHERE m.product_id = p.product_id), false)
  FROM purchases p
), days AS (
  SELECT table_name, day, count(*) AS row_count, count(*) FILTER (bad) AS faulty_rows FROM faults GROUP BY ALL
), scored AS (
  SELECT d.*, round((row_count - faulty_rows) * 100.0 / row_count, 2)::DECIMAL(5,2) AS score,
         (SELECT round((sum(w.row_count) - sum(w.faulty_rows)) * 100.0 / sum(w.row_count), 2)::DECIMAL(5,2) FROM days w
          WHERE w.table_name = d.table_name AND w.day BETWEEN d.day - 6 AND d.day) AS week_score
  FROM days d
)
SELECT *, score - lag(score) OVER (PARTITION BY table_name ORDER BY day) AS score_change FROM scored
"""
