"""Reference SQL (DuckDB dialect) for the summary, view, ranking, audit and
reconciliation queries, used to test them.

Tables are the stored ones under their own names (``shoppers``,
``merchandise``, ``purchases``).  DuckDB divides decimals in floating point,
so ratios rounded to cents are computed exactly in integer cents
(:func:`exact_r2`).
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2024-06-30 00:00:00'"
AS_OF_DATE = "DATE '2024-06-30'"


def exact_r2(num: str, den: str) -> str:
    """round(num / den, 2), half away from zero, for exact numbers with at most
    two decimals; NULL when either side is NULL or den is 0."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    return (f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE "
            f"CAST(sign({n}) * sign({d}) * ((abs({n}) * 200 + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0))"
            f" * 0.01 END)")


def r2(expr: str) -> str:
    """round(expr, 2) for an exact decimal."""
    return f"round(CAST(({expr}) AS DECIMAL(38,6)), 2)"


# Data columns of each stored table besides its key and audit times.
CUSTOMER_COLUMNS = ("first_name", "last_name", "email", "phone", "city", "state", "pincode", "registration_date",
                    "age", "gender")
PRODUCT_COLUMNS = ("product_name", "category", "subcategory", "brand", "price", "cost", "stock_quantity", "supplier")
ORDER_COLUMNS = ("customer_id", "product_id", "order_date", "quantity", "unit_price", "total_amount",
                 "payment_method", "order_status")


def current(table: str, key: str, name: str, columns: tuple[str, ...]) -> str:
    """Per key the newest version: latest updated_at, then created_at, then the
    most complete row, then the smallest values column by column."""
    filled = " + ".join(f"CASE WHEN {c} IS NOT NULL THEN 1 ELSE 0 END" for c in columns)
    values = ", ".join(f"{c} ASC NULLS LAST" for c in columns)
    return (f"{name} AS (SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, "
            f"({filled}) DESC, {values}) = 1)")


CUR_CUSTOMERS = current("shoppers", "customer_id", "cur_customers", CUSTOMER_COLUMNS)
CUR_PRODUCTS = current("merchandise", "product_id", "cur_products", PRODUCT_COLUMNS)
CUR_ORDERS = current("purchases", "order_id", "cur_orders", ORDER_COLUMNS)
DELIVERED = "delivered AS (SELECT * FROM cur_orders WHERE order_status = 'Delivered')"

CUSTOMER_SUMMARY_BODY = f"""
per_customer AS (
  SELECT customer_id, count(*) AS n, sum(total_amount) AS s, count(total_amount) AS na,
         min(order_date) AS f, max(order_date) AS l, count(DISTINCT product_id) AS up
  FROM delivered GROUP BY customer_id),
customer_summary AS (
  SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email, c.city, c.state,
         CAST(coalesce(a.n, 0) AS BIGINT) AS total_orders,
         CAST(coalesce(a.s, 0) AS DECIMAL(22,2)) AS total_spent,
         CAST(coalesce(a.s / nullif(a.na, 0), 0) AS DOUBLE) AS avg_order_value,
         a.f AS first_purchase_date, a.l AS last_purchase_date,
         CAST({AS_OF_DATE} - CAST(a.l AS DATE) AS INTEGER) AS days_since_last_order,
         CAST(coalesce(a.up, 0) AS BIGINT) AS unique_products_purchased,
         CASE WHEN {AS_OF_DATE} - CAST(a.l AS DATE) <= 30 THEN 'Active'
              WHEN {AS_OF_DATE} - CAST(a.l AS DATE) <= 90 THEN 'At Risk'
              ELSE 'Churned' END AS customer_status,
         {AS_OF} AS last_updated
  FROM cur_customers c LEFT JOIN per_customer a USING (customer_id))"""

CUSTOMER_SUMMARY_CTE = f"WITH {CUR_CUSTOMERS}, {CUR_ORDERS}, {DELIVERED}, {CUSTOMER_SUMMARY_BODY}"

PRODUCT_SUMMARY_BODY = f"""
per_product AS (
  SELECT product_id, count(*) AS ts, count(DISTINCT order_id) AS tor, sum(quantity) AS u,
         sum(total_amount) AS r, count(DISTINCT customer_id) AS uc
  FROM delivered GROUP BY product_id),
product_summary AS (
  SELECT p.product_id, p.product_name, p.category, p.brand, p.price,
         CAST(coalesce(ts, 0) AS BIGINT) AS times_sold, CAST(coalesce(tor, 0) AS BIGINT) AS total_orders,
         CAST(coalesce(u, 0) AS BIGINT) AS total_units_sold, CAST(coalesce(r, 0) AS DECIMAL(22,2)) AS total_revenue,
         CAST(coalesce(uc, 0) AS BIGINT) AS unique_customers,
         CAST({exact_r2('(p.price - p.cost) * 100', 'p.price')} AS DECIMAL(22,2)) AS profit_margin_pct,
         {AS_OF} AS last_updated
  FROM cur_products p LEFT JOIN per_product USING (product_id))"""

PRODUCT_SUMMARY_CTE = f"WITH {CUR_PRODUCTS}, {CUR_ORDERS}, {DELIVERED}, {PRODUCT_SUMMARY_BODY}"

DAILY_SUMMARY_BODY = f"""
daily_sales_summary AS (
  SELECT CAST(order_date AS DATE) AS sale_date, CAST(count(*) AS BIGINT) AS total_orders,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_revenue,
         CAST(coalesce({exact_r2('sum(total_amount)', 'count(total_amount)')}, 0) AS DECIMAL(22,2)) AS avg_order_value,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_units, {AS_OF} AS last_updated
  FROM delivered GROUP BY 1)"""

DAILY_SUMMARY_CTE = f"WITH {CUR_ORDERS}, {DELIVERED}, {DAILY_SUMMARY_BODY}"

MONTHLY_SUMMARY_BODY = f"""
months AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS total_orders,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_revenue,
         CAST(coalesce({exact_r2('sum(total_amount)', 'count(total_amount)')}, 0) AS DECIMAL(22,2)) AS avg_order_value,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_units
  FROM delivered GROUP BY 1),
with_prev AS (
  SELECT *, lag(total_revenue) OVER (ORDER BY month ASC NULLS LAST) AS prev_month_revenue FROM months),
monthly_sales_summary AS (
  SELECT month, total_orders, unique_customers, total_revenue, avg_order_value, total_units,
         CAST(prev_month_revenue AS DECIMAL(22,2)) AS prev_month_revenue,
         CAST({exact_r2('(total_revenue - prev_month_revenue) * 100', 'prev_month_revenue')} AS DECIMAL(22,2))
           AS mom_growth_pct,
         {AS_OF} AS last_updated
  FROM with_prev)"""

MONTHLY_SUMMARY_CTE = f"WITH {CUR_ORDERS}, {DELIVERED}, {MONTHLY_SUMMARY_BODY}"

CUSTOMER_SUMMARY_SQL = f"{CUSTOMER_SUMMARY_CTE} SELECT * FROM customer_summary"
PRODUCT_SUMMARY_SQL = f"{PRODUCT_SUMMARY_CTE} SELECT * FROM product_summary"
DAILY_SALES_SUMMARY_SQL = f"{DAILY_SUMMARY_CTE} SELECT * FROM daily_sales_summary"
MONTHLY_SALES_SUMMARY_SQL = f"{MONTHLY_SUMMARY_CTE} SELECT * FROM monthly_sales_summary"

CUSTOMER_RECENCY_PER_ORDER_SQL = f"""
WITH {CUR_CUSTOMERS}, {CUR_ORDERS}, {DELIVERED},
per_customer AS (
  SELECT customer_id, count(DISTINCT order_id) AS n, sum(total_amount) AS s, count(total_amount) AS na,
         min(order_date) AS f, max(order_date) AS l
  FROM delivered GROUP BY customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email,
       CAST(coalesce(a.n, 0) AS BIGINT) AS total_orders, CAST(a.s AS DECIMAL(22,2)) AS total_spent,
       CAST(a.s / nullif(a.na, 0) AS DOUBLE) AS avg_order_value,
       a.l AS last_purchase_date, a.f AS first_purchase_date,
       CAST({exact_r2(f'{AS_OF_DATE} - CAST(a.l AS DATE)', 'a.n')} AS DECIMAL(22,2)) AS days_since_purchase
FROM cur_customers c LEFT JOIN per_customer a USING (customer_id)"""

PRODUCT_UNIT_ECONOMICS_SQL = f"""
WITH {CUR_PRODUCTS}, {CUR_ORDERS}, {DELIVERED},
per_product AS (
  SELECT product_id, count(*) AS ts, count(DISTINCT order_id) AS tor, sum(quantity) AS q,
         sum(total_amount) AS r, max(order_date) AS l
  FROM delivered GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category, p.price,
       CAST(coalesce(ts, 0) AS BIGINT) AS total_units_sold, CAST(coalesce(tor, 0) AS BIGINT) AS total_orders,
       CAST(q AS BIGINT) AS quantity_sold, CAST(r AS DECIMAL(22,2)) AS total_revenue,
       CAST({exact_r2('r', 'q')} AS DECIMAL(22,2)) AS avg_price_sold, l AS last_sold_date,
       CAST({exact_r2('r', 'ts')} AS DECIMAL(22,2)) AS revenue_per_order
FROM cur_products p LEFT JOIN per_product USING (product_id)"""

DAILY_REVENUE_PER_ORDER_SQL = f"""
WITH {CUR_ORDERS}, {DELIVERED}
SELECT CAST(order_date AS DATE) AS date, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST({exact_r2('sum(total_amount)', 'count(total_amount)')} AS DECIMAL(22,2)) AS avg_order_value,
       CAST(sum(quantity) AS BIGINT) AS total_units,
       CAST({exact_r2('sum(total_amount)', 'count(*)')} AS DECIMAL(22,2)) AS revenue_per_order
FROM delivered GROUP BY 1"""

PRODUCT_PROFITABILITY_SQL = f"""
WITH {CUR_PRODUCTS}, {CUR_ORDERS}, {DELIVERED},
per_product AS (
  SELECT product_id, count(*) AS ts, sum(quantity) AS u, sum(total_amount) AS r,
         min(order_date) AS f, max(order_date) AS l
  FROM delivered GROUP BY product_id),
joined AS (
  SELECT p.*, CAST(coalesce(ts, 0) AS BIGINT) AS times_sold, CAST(coalesce(u, 0) AS BIGINT) AS total_units_sold,
         CAST(coalesce(r, 0) AS DECIMAL(22,2)) AS total_revenue, f, l
  FROM cur_products p LEFT JOIN per_product USING (product_id))
SELECT product_id, product_name, category, subcategory, brand, price, cost, times_sold, total_units_sold,
       total_revenue,
       CAST(total_units_sold * (price - cost) AS DECIMAL(22,2)) AS total_profit,
       CAST({exact_r2('(total_revenue - total_units_sold * cost) * 100', 'total_revenue')} AS DECIMAL(22,2))
         AS profit_margin_pct,
       CAST({exact_r2('total_units_sold', 'times_sold')} AS DECIMAL(22,2)) AS avg_quantity_per_order,
       CAST({exact_r2('total_revenue', 'times_sold')} AS DECIMAL(22,2)) AS avg_order_value,
       f AS first_sold_date, l AS last_sold_date
FROM joined"""

PERIOD_SALES_DETAIL_SQL = f"""
WITH {CUR_ORDERS}, {DELIVERED}
SELECT CAST(order_date AS DATE) AS period_start, strftime(CAST(order_date AS DATE), '%Y-%m-%d') AS period_label,
       CAST(count(*) AS BIGINT) AS total_orders, CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products_sold,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST({exact_r2('sum(total_amount)', 'count(total_amount)')} AS DECIMAL(22,2)) AS avg_order_value,
       CAST(sum(quantity) AS BIGINT) AS total_units,
       min(total_amount) AS min_order_value, max(total_amount) AS max_order_value
FROM delivered GROUP BY 1"""

MONTHLY_SALES_DETAIL_SQL = f"""
WITH {CUR_ORDERS}, {DELIVERED}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS period_start,
       strftime(CAST(date_trunc('month', order_date) AS DATE), '%Y-%m') AS period_label,
       CAST(count(*) AS BIGINT) AS total_orders, CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products_sold,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST({exact_r2('sum(total_amount)', 'count(total_amount)')} AS DECIMAL(22,2)) AS avg_order_value,
       CAST(sum(quantity) AS BIGINT) AS total_units,
       min(total_amount) AS min_order_value, max(total_amount) AS max_order_value
FROM delivered GROUP BY 1"""

TOP_CUSTOMERS_SQL = f"""{CUSTOMER_SUMMARY_CTE}
SELECT customer_id, customer_name, email, city, state, total_orders, total_spent, avg_order_value,
       days_since_last_order, customer_status,
       CASE WHEN total_spent > 500000 THEN 'VIP' WHEN total_spent > 250000 THEN 'Premium' ELSE 'Standard' END
         AS customer_tier
FROM customer_summary WHERE customer_status = 'Active'
ORDER BY total_spent DESC, customer_id"""

TOP_PRODUCTS_SQL = f"""{PRODUCT_SUMMARY_CTE}
SELECT product_id, product_name, category, brand, price, times_sold, total_units_sold, total_revenue,
       profit_margin_pct, unique_customers,
       CASE WHEN total_revenue > 1000000 THEN 'Bestseller' WHEN total_revenue > 500000 THEN 'Popular'
            ELSE 'Growing' END AS product_tier
FROM product_summary WHERE times_sold > 0
ORDER BY total_revenue DESC, product_id"""

CUSTOMER_RFM_SEGMENTS_SQL = f"""{CUSTOMER_SUMMARY_CTE}
SELECT customer_id, customer_name, email, total_orders AS frequency, days_since_last_order AS recency,
       total_spent AS monetary,
       CASE WHEN days_since_last_order <= 30 AND total_spent > 500000 THEN 'Champions'
            WHEN days_since_last_order <= 30 AND total_spent > 250000 THEN 'Loyal VIPs'
            WHEN days_since_last_order <= 30 THEN 'Potential Loyalists'
            WHEN days_since_last_order <= 60 THEN 'At Risk - High Value'
            WHEN days_since_last_order <= 90 THEN 'Need Attention'
            WHEN days_since_last_order <= 180 THEN 'At Risk - Low Value'
            ELSE 'Lost' END AS rfm_segment,
       CASE WHEN total_orders >= 50 THEN 'Very Frequent' WHEN total_orders >= 20 THEN 'Frequent'
            WHEN total_orders >= 10 THEN 'Regular' WHEN total_orders >= 5 THEN 'Occasional'
            ELSE 'One-time' END AS purchase_frequency
FROM customer_summary
ORDER BY monetary DESC, customer_id"""

SALES_TRENDS_DAILY_SQL = f"""{DAILY_SUMMARY_CTE},
with_prev AS (
  SELECT *, lag(total_revenue) OVER (ORDER BY sale_date ASC NULLS LAST) AS prev FROM daily_sales_summary)
SELECT sale_date, total_orders, unique_customers, total_revenue, avg_order_value, total_units,
       CAST(prev AS DECIMAL(22,2)) AS prev_day_revenue,
       CAST({exact_r2('(total_revenue - prev) * 100', 'prev')} AS DECIMAL(22,2)) AS daily_growth_pct,
       CASE WHEN dayofweek(sale_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type
FROM with_prev
ORDER BY sale_date DESC NULLS LAST"""

MONTHLY_PERFORMANCE_SQL = f"""{MONTHLY_SUMMARY_CTE}
SELECT month, total_orders, unique_customers, total_revenue, avg_order_value, total_units,
       CAST({exact_r2('total_revenue', 'unique_customers')} AS DECIMAL(22,2)) AS revenue_per_customer,
       mom_growth_pct,
       CASE WHEN mom_growth_pct > 20 THEN 'Excellent Growth' WHEN mom_growth_pct > 5 THEN 'Good Growth'
            WHEN mom_growth_pct > 0 THEN 'Slight Growth' WHEN mom_growth_pct >= -5 THEN 'Minor Decline'
            ELSE 'Significant Decline' END AS growth_status
FROM monthly_sales_summary
ORDER BY month DESC NULLS LAST"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH {CUR_PRODUCTS}, {CUR_ORDERS}, {DELIVERED},
joined AS (SELECT p.category, p.product_id, d.order_id, d.customer_id, d.total_amount, d.quantity
           FROM cur_products p LEFT JOIN delivered d ON p.product_id = d.product_id)
SELECT category, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS category_revenue,
       CAST({exact_r2('sum(total_amount)', 'count(total_amount)')} AS DECIMAL(22,2)) AS avg_order_value,
       CAST(sum(quantity) AS BIGINT) AS total_units,
       CAST(count(DISTINCT product_id) AS BIGINT) AS product_count,
       CAST({exact_r2('sum(total_amount)', 'count(DISTINCT product_id)')} AS DECIMAL(22,2)) AS revenue_per_product
FROM joined GROUP BY category
ORDER BY category_revenue DESC NULLS FIRST, category"""

PAYMENT_METHOD_ANALYSIS_SQL = f"""
WITH {CUR_ORDERS}, {DELIVERED}, total AS (SELECT count(*) AS n FROM cur_orders)
SELECT payment_method, CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST({exact_r2('sum(total_amount)', 'count(total_amount)')} AS DECIMAL(22,2)) AS avg_transaction_value,
       CAST({exact_r2('count(*) * 100', 'any_value(total.n)')} AS DECIMAL(22,2)) AS percentage_of_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM delivered, total GROUP BY payment_method
ORDER BY total_revenue DESC NULLS LAST, payment_method NULLS LAST"""

ORDER_STATUS_DISTRIBUTION_SQL = f"""
WITH {CUR_ORDERS}, total AS (SELECT count(*) AS n FROM cur_orders)
SELECT order_status, CAST(count(*) AS BIGINT) AS order_count,
       CAST({exact_r2('count(*) * 100', 'any_value(total.n)')} AS DECIMAL(22,2)) AS percentage,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue_impact,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS affected_customers
FROM cur_orders, total GROUP BY order_status
ORDER BY order_count DESC, order_status NULLS LAST"""

TOP_SPENDERS_SQL = f"""{CUSTOMER_SUMMARY_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank,
       customer_id, customer_name, total_spent, total_orders
FROM customer_summary ORDER BY total_spent DESC, customer_id LIMIT 5"""

TOP_REVENUE_PRODUCTS_SQL = f"""{PRODUCT_SUMMARY_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, total_revenue, times_sold
FROM product_summary ORDER BY total_revenue DESC, product_id LIMIT 5"""

TOP_SALES_DAYS_SQL = f"""{DAILY_SUMMARY_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, sale_date ASC NULLS LAST) AS INTEGER) AS rank,
       sale_date, total_revenue, total_orders
FROM daily_sales_summary ORDER BY total_revenue DESC, sale_date ASC NULLS LAST LIMIT 5"""

REVENUE_TREND_SQL = f"""{MONTHLY_SUMMARY_CTE}
SELECT month, total_revenue, mom_growth_pct FROM monthly_sales_summary ORDER BY month DESC NULLS LAST"""

TOP_CUSTOMERS_ALL_ORDERS_SQL = f"""
WITH {CUR_CUSTOMERS}, {CUR_ORDERS},
spend AS (SELECT c.customer_id, c.first_name, c.last_name, CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS total_spent
          FROM cur_orders o JOIN cur_customers c ON o.customer_id = c.customer_id
          GROUP BY c.customer_id, c.first_name, c.last_name)
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, first_name, last_name, total_spent
FROM spend ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 10"""

AUDIT_CUSTOMER_SUMMARY_SQL = f"""{CUSTOMER_SUMMARY_CTE}
SELECT 'customer_summary' AS table_name, CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(sum(total_spent) AS DECIMAL(22,2)) AS total_customer_revenue,
       CAST(round(avg(avg_order_value), 2) AS DECIMAL(22,2)) AS avg_order_value,
       min(customer_status) AS min_status, max(customer_status) AS max_status
FROM customer_summary"""

AUDIT_PRODUCT_SUMMARY_SQL = f"""{PRODUCT_SUMMARY_CTE}
SELECT 'product_summary' AS table_name, CAST(count(*) AS BIGINT) AS total_products,
       CAST(sum(times_sold) AS BIGINT) AS total_sales, CAST(sum(total_units_sold) AS BIGINT) AS total_units,
       CAST(sum(total_revenue) AS DECIMAL(22,2)) AS total_product_revenue,
       CAST({exact_r2('sum(profit_margin_pct)', 'count(profit_margin_pct)')} AS DECIMAL(22,2)) AS avg_profit_margin,
       CAST(count(DISTINCT category) AS BIGINT) AS categories
FROM product_summary"""

AUDIT_DAILY_SUMMARY_SQL = f"""{DAILY_SUMMARY_CTE}
SELECT 'daily_sales_summary' AS table_name, CAST(count(*) AS BIGINT) AS total_days,
       min(sale_date) AS earliest_date, max(sale_date) AS latest_date,
       CAST(sum(total_orders) AS BIGINT) AS cumulative_orders,
       CAST(sum(total_revenue) AS DECIMAL(22,2)) AS total_daily_revenue,
       CAST({exact_r2('sum(avg_order_value)', 'count(avg_order_value)')} AS DECIMAL(22,2)) AS average_aov
FROM daily_sales_summary"""

AUDIT_MONTHLY_SUMMARY_SQL = f"""{MONTHLY_SUMMARY_CTE}
SELECT 'monthly_sales_summary' AS table_name, CAST(count(*) AS BIGINT) AS total_months,
       min(month) AS earliest_month, max(month) AS latest_month,
       CAST(sum(total_orders) AS BIGINT) AS total_monthly_orders,
       CAST(sum(total_revenue) AS DECIMAL(22,2)) AS total_monthly_revenue,
       CAST({exact_r2('sum(mom_growth_pct)', 'count(mom_growth_pct)')} AS DECIMAL(22,2)) AS avg_mom_growth
FROM monthly_sales_summary"""

CROSS_SUMMARY_CONSISTENCY_SQL = f"""
WITH {CUR_CUSTOMERS}, {CUR_ORDERS}, {DELIVERED}, {CUSTOMER_SUMMARY_BODY}, {DAILY_SUMMARY_BODY},
{MONTHLY_SUMMARY_BODY},
d AS (SELECT sum(total_revenue) AS r, sum(total_orders) AS o FROM daily_sales_summary),
m AS (SELECT sum(total_revenue) AS r, sum(total_orders) AS o FROM monthly_sales_summary),
c AS (SELECT sum(total_spent) AS r, sum(total_orders) AS o FROM customer_summary)
SELECT 'Revenue Consistency' AS check_name, CAST(d.r AS DECIMAL(22,2)) AS daily_total,
       CAST(m.r AS DECIMAL(22,2)) AS monthly_total, CAST(c.r AS DECIMAL(22,2)) AS customer_total FROM d, m, c
UNION ALL
SELECT 'Order Consistency', CAST(d.o AS DECIMAL(22,2)), CAST(m.o AS DECIMAL(22,2)), CAST(c.o AS DECIMAL(22,2))
FROM d, m, c"""

RECONCILE_DAILY_REVENUE_SQL = f"""{DAILY_SUMMARY_CTE},
ds AS (SELECT sum(total_revenue) AS s FROM daily_sales_summary),
os AS (SELECT sum(total_amount) AS s FROM delivered
       WHERE CAST(order_date AS DATE) IN (SELECT sale_date FROM daily_sales_summary WHERE sale_date IS NOT NULL))
SELECT CAST(ds.s AS DECIMAL(22,2)) AS daily_sum, CAST(os.s AS DECIMAL(22,2)) AS order_sum,
       CAST(abs(coalesce(ds.s, 0) - coalesce(os.s, 0)) AS DECIMAL(22,2)) AS difference,
       CASE WHEN abs(coalesce(ds.s, 0) - coalesce(os.s, 0)) < 1 THEN 'PASS' ELSE 'WARNING' END AS status
FROM ds, os"""

MONTHLY_COVERAGE_SQL = f"""{MONTHLY_SUMMARY_CTE}
SELECT CAST(count(*) AS BIGINT) AS total_months, CAST(count(mom_growth_pct) AS BIGINT) AS months_with_growth,
       min(month) AS earliest_month, max(month) AS latest_month, 'PASS' AS status
FROM monthly_sales_summary"""

RECONCILE_CUSTOMER_ORDERS_SQL = f"""{CUSTOMER_SUMMARY_CTE},
s AS (SELECT count(*) AS customers, sum(total_orders) AS o FROM customer_summary),
a AS (SELECT count(*) AS n FROM delivered)
SELECT CAST(s.customers AS BIGINT) AS customers, CAST(s.o AS BIGINT) AS orders_in_summary,
       CAST(a.n AS BIGINT) AS actual_orders, CAST(abs(s.o - a.n) AS BIGINT) AS difference,
       CASE WHEN s.o = a.n THEN 'PASS' ELSE 'WARNING' END AS status
FROM s, a"""

RECONCILE_PRODUCT_REVENUE_SQL = f"""{PRODUCT_SUMMARY_CTE},
s AS (SELECT count(*) AS products, sum(total_revenue) AS r FROM product_summary),
a AS (SELECT sum(total_amount) AS r FROM delivered)
SELECT CAST(s.products AS BIGINT) AS products, CAST(s.r AS DECIMAL(22,2)) AS product_revenue,
       CAST(a.r AS DECIMAL(22,2)) AS actual_revenue,
       CAST(abs(coalesce(s.r, 0) - coalesce(a.r, 0)) AS DECIMAL(22,2)) AS difference,
       CASE WHEN abs(coalesce(s.r, 0) - coalesce(a.r, 0)) < 1 THEN 'PASS' ELSE 'WARNING' END AS status
FROM s, a"""

BATCH_METRICS_SQL = f"""
WITH {CUR_PRODUCTS}, {CUR_ORDERS},
o AS (SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
             CAST(sum(CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL
                           THEN quantity * unit_price - total_amount END) AS DECIMAL(22,2)) AS total_discount,
             CAST(sum(total_amount) / nullif(count(total_amount), 0) AS DOUBLE) AS avg_order_value,
             CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
             CAST(count(DISTINCT product_id) AS BIGINT) AS products_sold,
             min(order_date) AS first_order_date, max(order_date) AS last_order_date
      FROM cur_orders),
p AS (SELECT CAST(count(DISTINCT category) AS BIGINT) AS categories, min(price) AS min_price,
             max(price) AS max_price FROM cur_products)
SELECT * FROM o, p"""

TABLE_ROW_COUNTS_SQL = f"""
WITH {CUR_CUSTOMERS}, {CUR_PRODUCTS}, {CUR_ORDERS}, {DELIVERED}, {CUSTOMER_SUMMARY_BODY},
{PRODUCT_SUMMARY_BODY}, {DAILY_SUMMARY_BODY}, {MONTHLY_SUMMARY_BODY}
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM shoppers
UNION ALL SELECT 'products', count(*) FROM merchandise
UNION ALL SELECT 'orders', count(*) FROM purchases
UNION ALL SELECT 'customer_summary', count(*) FROM customer_summary
UNION ALL SELECT 'product_summary', count(*) FROM product_summary
UNION ALL SELECT 'daily_sales_summary', count(*) FROM daily_sales_summary
UNION ALL SELECT 'monthly_sales_summary', count(*) FROM monthly_sales_summary"""

REFRESH_SUMMARIES_SQL = f"""
WITH {CUR_CUSTOMERS}, {CUR_PRODUCTS}, {CUR_ORDERS}, {DELIVERED}, {CUSTOMER_SUMMARY_BODY},
{PRODUCT_SUMMARY_BODY}, {DAILY_SUMMARY_BODY}, {MONTHLY_SUMMARY_BODY}
SELECT 'customer_summary' AS summary_name, CAST(count(*) AS BIGINT) AS rows_written FROM customer_summary
UNION ALL SELECT 'product_summary', count(*) FROM product_summary
UNION ALL SELECT 'daily_sales_summary', count(*) FROM daily_sales_summary
UNION ALL SELECT 'monthly_sales_summary', count(*) FROM monthly_sales_summary"""

VERIFY_AGGREGATIONS_SQL = f"""
SELECT 'daily_vs_orders' AS check_name, status FROM ({RECONCILE_DAILY_REVENUE_SQL})
UNION ALL SELECT 'monthly_consistency', status FROM ({MONTHLY_COVERAGE_SQL})
UNION ALL SELECT 'customer_reconciliation', status FROM ({RECONCILE_CUSTOMER_ORDERS_SQL})
UNION ALL SELECT 'product_revenue', status FROM ({RECONCILE_PRODUCT_REVENUE_SQL})"""


STOCK_COVER_SQL = f"""
WITH {CUR_PRODUCTS}, {CUR_ORDERS}, {DELIVERED},
sold AS (
  SELECT product_id, sum(quantity) AS units FROM delivered
  WHERE order_date > {AS_OF} - INTERVAL 30 DAY AND order_date <= {AS_OF} GROUP BY product_id)
SELECT product_id, product_name, category, stock_quantity, CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       CASE WHEN units > 0 THEN CASE WHEN stock_quantity < 0 THEN 0 ELSE stock_quantity END * 30.0 / units END
         AS days_of_cover
FROM cur_products LEFT JOIN sold USING (product_id)"""

COHORT_RETENTION_SQL = f"""
WITH {CUR_ORDERS}, {DELIVERED},
bought AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, total_amount FROM delivered
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
months AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since_first,
         count(DISTINCT customer_id) AS active_customers, coalesce(sum(total_amount), 0) AS revenue
  FROM bought JOIN cohorts USING (customer_id) GROUP BY ALL)
SELECT cohort_month, months_since_first, cohort_size, active_customers,
       {exact_r2("active_customers * 100", "cohort_size")} AS retention_pct, revenue
FROM months JOIN sizes USING (cohort_month)"""

# Who had bought by 31 May and placed no order in the 30 days from then on.
BUYERS_WHO_LEFT_SQL = f"""
WITH {CUR_ORDERS}, {DELIVERED}
SELECT customer_id,
       count(*) FILTER (order_date >= '2024-05-31' AND order_date < DATE '2024-05-31' + INTERVAL 30 DAY) = 0 AS churned
FROM delivered WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id HAVING min(order_date) < '2024-05-31'"""
