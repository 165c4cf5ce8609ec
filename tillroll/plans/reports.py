"""Summaries, views, rankings, audits and reconciliations as named queries.

Each function reads the shop's tables from ``data_dir`` and returns a lazy
DataFrame; ``as_of`` is the reference time for recency and defaults to the
data's own reference time.
"""

from __future__ import annotations

from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import churn, reconcile, segments, summaries, trends, views
from tillroll.plans.common import Shop
from tillroll.schemas import BASE_TABLES, SUMMARY_TABLES
from tillroll.session import run_folder
from tillroll.sources.files import load_table, save_json, save_table
from tillroll.sources.tables import read_base


def customer_summary(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """One row per customer over Delivered orders, non-buyers included."""
    return Shop(spark, data_dir, as_of).customer_summary()


def product_summary(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """One row per product over Delivered orders, unsold products included."""
    return Shop(spark, data_dir, as_of).product_summary()


def daily_sales_summary(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """One row per day with a Delivered order."""
    return Shop(spark, data_dir, as_of).daily_sales_summary()


def monthly_sales_summary(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """One row per month with a Delivered order, with month-over-month growth."""
    return Shop(spark, data_dir, as_of).monthly_sales_summary()


def customer_recency_per_order(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Per customer, Delivered counts, spend and dates, with days since the last purchase per order."""
    shop = Shop(spark, data_dir, as_of)
    return summaries.customer_recency_per_order(shop.customers, shop.orders, as_of)


def product_unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, Delivered rows, quantities, revenue, realised price and revenue per order."""
    shop = Shop(spark, data_dir)
    return summaries.product_unit_economics(shop.products, shop.orders)


def daily_revenue_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Delivered sales keyed by date, with revenue per order."""
    return summaries.daily_revenue_per_order(Shop(spark, data_dir).orders)


def product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, Delivered sales with cost, profit, margins and first and last sale."""
    shop = Shop(spark, data_dir)
    return summaries.product_profitability(shop.products, shop.orders)


def period_sales_detail(spark: SparkSession, data_dir: str, grain: str = "day") -> DataFrame:
    """Delivered sales per day (or month) with products sold and order value range."""
    return summaries.period_sales_detail(Shop(spark, data_dir).orders, grain)


def monthly_sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered sales per month with products sold, smallest and largest
    order and a yyyy-MM label."""
    return summaries.period_sales_detail(Shop(spark, data_dir).orders, "month")


def top_customers(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Active customers with a spend tier, best spenders first."""
    return views.top_customers(Shop(spark, data_dir, as_of).customer_summary())


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold at least once with a revenue tier, highest revenue first."""
    return views.top_products(Shop(spark, data_dir).product_summary())


def customer_rfm_segments(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Which customers are the best, and which are being lost."""
    return views.customer_rfm_segments(Shop(spark, data_dir, as_of).customer_summary())


def sales_trends_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales with the previous day's revenue, growth and a weekday or weekend label."""
    return views.sales_trends_daily(Shop(spark, data_dir).daily_sales_summary())


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales with revenue per customer and a growth label."""
    return views.monthly_performance(Shop(spark, data_dir).monthly_sales_summary())


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, Delivered sales of its products; unsold products count."""
    shop = Shop(spark, data_dir)
    return views.category_performance(shop.products, shop.orders)


def payment_method_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment method, Delivered sales and their share of all orders."""
    return views.payment_method_analysis(Shop(spark, data_dir).orders)


def order_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order status, count, share, revenue and customers affected."""
    return views.order_status_distribution(Shop(spark, data_dir).orders)


def top_spenders(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` customers with the highest Delivered spend."""
    return views.top_spenders(Shop(spark, data_dir).customer_summary(), k)


def top_revenue_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest Delivered revenue."""
    return views.top_revenue_products(Shop(spark, data_dir).product_summary(), k)


def top_sales_days(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` days with the highest Delivered revenue."""
    return views.top_sales_days(Shop(spark, data_dir).daily_sales_summary(), k)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly Delivered revenue with growth, newest month first."""
    return views.revenue_trend(Shop(spark, data_dir).monthly_sales_summary())


def top_customers_all_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest order totals over every status."""
    shop = Shop(spark, data_dir)
    return views.top_customers_all_orders(shop.customers, shop.orders, k)


def audit_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row over the customer summary."""
    return reconcile.audit_customer_summary(Shop(spark, data_dir).customer_summary())


def audit_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row over the product summary."""
    return reconcile.audit_product_summary(Shop(spark, data_dir).product_summary())


def audit_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row over the daily summary."""
    return reconcile.audit_daily_summary(Shop(spark, data_dir).daily_sales_summary())


def audit_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row over the monthly summary."""
    return reconcile.audit_monthly_summary(Shop(spark, data_dir).monthly_sales_summary())


def cross_summary_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order totals of the daily, monthly and customer summaries side by side."""
    shop = Shop(spark, data_dir)
    return reconcile.cross_summary_consistency(shop.daily_sales_summary(), shop.monthly_sales_summary(),
                                               shop.customer_summary())


def reconcile_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summary revenue against Delivered orders on the summarised days."""
    shop = Shop(spark, data_dir)
    return reconcile.reconcile_daily_revenue(shop.daily_sales_summary(), shop.orders)


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarised months, those with a growth figure, and the month range."""
    return reconcile.monthly_coverage(Shop(spark, data_dir).monthly_sales_summary())


def reconcile_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders counted in the customer summary against all Delivered orders."""
    shop = Shop(spark, data_dir)
    return reconcile.reconcile_customer_orders(shop.customer_summary(), shop.orders)


def reconcile_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue in the product summary against all Delivered revenue."""
    shop = Shop(spark, data_dir)
    return reconcile.reconcile_product_revenue(shop.product_summary(), shop.orders)


def stock_cover(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                window_days: int = 30) -> DataFrame:
    """For every product, how many days its stock lasts at the recent rate of Delivered sales."""
    shop = Shop(spark, data_dir)
    return trends.stock_cover(shop.products, shop.orders, as_of, window_days)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first Delivered order, and how many buy again in later months."""
    return trends.cohort_retention(Shop(spark, data_dir).orders)


def churn_prediction(spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 5, 31),
                     horizon_days: int = 30) -> DataFrame:
    """For every buyer, the chance to buy nothing in the days after ``as_of``, and whether that came true."""
    return churn.churn_prediction(Shop(spark, data_dir).orders, as_of, horizon_days)


def learn_customer_segments(spark: SparkSession, data_dir: str, as_of: datetime | None = None, k: int = 5) -> DataFrame:
    """Every buyer with one of ``k`` segments learnt from recency, frequency and spend."""
    return segments.customer_segments(Shop(spark, data_dir).orders, as_of, k)


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the orders and products: revenue, discount, buyers, ranges."""
    shop = Shop(spark, data_dir)
    return reconcile.batch_metrics(shop.products, shop.orders)


def _summaries(shop: Shop) -> dict[str, DataFrame]:
    return {"customer_summary": shop.customer_summary(), "product_summary": shop.product_summary(),
            "daily_sales_summary": shop.daily_sales_summary(),
            "monthly_sales_summary": shop.monthly_sales_summary()}


def refresh_summaries(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      as_of: datetime | None = None, current_dir: str | None = None) -> DataFrame:
    """Rebuild the four summary tables in full under ``out_dir`` and report each
    one's row count.

    The current rows of the three tables come from the snapshot in
    ``current_dir``; without one their repeated keys are looked up once, and each summary
    reads only the columns it needs.  Every table is
    written as a new version and switched in only when complete, so a failed
    refresh leaves the previous one readable; row counts are observed while
    writing, so nothing is read back.
    """
    out_dir = out_dir or run_folder(spark, "summaries")
    shop = Shop(spark, data_dir, as_of, current_dir)
    counts = []
    for name, df in _summaries(shop).items():
        seen = Observation(name)
        save_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), out_dir, name)
        counts.append((name, int(seen.get["rows"])))
    return spark.createDataFrame(counts, "summary_name string, rows_written bigint")


def verify_aggregations(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        as_of: datetime | None = None) -> DataFrame:
    """Scheduled refresh: rebuild the summaries, then run the four verification
    checks on the new tables and save their statuses with a run stamp."""
    out_dir = out_dir or run_folder(spark, "verify_aggregations")
    refresh_summaries(spark, data_dir, out_dir, as_of)
    shop = Shop(spark, data_dir, as_of)
    saved = {name: load_table(spark, out_dir, name) for name in SUMMARY_TABLES}
    result = reconcile.verification_statuses(
        reconcile.reconcile_daily_revenue(saved["daily_sales_summary"], shop.orders),
        reconcile.monthly_coverage(saved["monthly_sales_summary"]),
        reconcile.reconcile_customer_orders(saved["customer_summary"], shop.orders),
        reconcile.reconcile_product_revenue(saved["product_summary"], shop.orders))
    save_json(result, out_dir, "verification")
    return result


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per base and summary table; a table that cannot be read reports 0."""
    shop = Shop(spark, data_dir)
    readers = {spec.name: (lambda spec=spec: read_base(spark, data_dir, spec)) for spec in BASE_TABLES}
    readers |= {name: getattr(shop, name) for name in SUMMARY_TABLES}
    counts = []
    for name, read in readers.items():
        try:  # a damaged file only shows when it is read, so each table is counted on its own
            counts.append((name, read().count()))
        except (PySparkException, Py4JJavaError):
            counts.append((name, 0))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
