"""The stored tables behind a sales dashboard, and how they keep up with the orders."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import MONEY
from tillroll.operators import reconcile, refresh, summaries, views
from tillroll.plans.common import Shop, evaluated
from tillroll.plans.loading import load_all, snapshot_current_tables
from tillroll.plans.reports import refresh_summaries
from tillroll.session import run_folder
from tillroll.sources.files import load_table, save_table


def refresh_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      as_of: datetime | None = None) -> DataFrame:
    """Refresh the summary tables, then store the eight dashboard views, and
    report each view's rows and revenue.

    Current rows are written once under ``out_dir``; summaries read them with only
    the columns they need, and five of the views read the stored summaries.
    """
    out_dir = out_dir or run_folder(spark, "dashboard")
    snapshot_current_tables(spark, data_dir, out_dir)
    refresh_summaries(spark, data_dir, out_dir, as_of, current_dir=out_dir)
    shop = Shop(spark, data_dir, as_of, current_dir=out_dir, summary_dir=out_dir)
    customers, daily = shop.customer_summary(), shop.daily_sales_summary()
    frames = {  # view -> its rows and the column that holds its revenue
        "top_customers": (views.top_customers(customers), "total_spent"),
        "top_products": (views.top_products(shop.product_summary()), "total_revenue"),
        "customer_rfm_segments": (views.customer_rfm_segments(customers), "monetary"),
        "sales_trends_daily": (views.sales_trends_daily(daily), "total_revenue"),
        "monthly_performance": (views.monthly_performance(shop.monthly_sales_summary()), "total_revenue"),
        "category_performance": (views.category_performance(shop.products, shop.orders), "category_revenue"),
        "payment_method_analysis": (views.payment_method_analysis(shop.orders), "total_revenue"),
        "order_status_distribution": (views.order_status_distribution(shop.orders), "revenue_impact"),
    }
    report = []
    for name, (view, revenue) in frames.items():
        seen = Observation(name)
        total = F.coalesce(F.sum(revenue), F.lit(0)).cast(MONEY)
        save_table(view.observe(seen, F.count(F.lit(1)).alias("rows"), total.alias("revenue")), out_dir, name)
        report.append((name, int(seen.get["rows"]), seen.get["revenue"]))
    return spark.createDataFrame(report, "view_name string, row_count bigint, revenue decimal(22,2)")


def _differences(shop: Shop, prefix: str) -> DataFrame:
    """How far the stored summaries of ``shop`` are from its orders, per check."""
    checks = {
        "daily_vs_orders": reconcile.reconcile_daily_revenue(shop.daily_sales_summary(), shop.orders),
        "customer_reconciliation": reconcile.reconcile_customer_orders(shop.customer_summary(), shop.orders),
        "product_revenue": reconcile.reconcile_product_revenue(shop.product_summary(), shop.orders),
    }
    rows = [check.select(F.lit(name).alias("check_name"), F.col("difference").cast(MONEY).alias(f"{prefix}_difference"),
                         F.col("status").alias(f"{prefix}_status")) for name, check in checks.items()]
    return evaluated(reduce(DataFrame.unionByName, rows))


def refresh_stale_summaries(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            as_of: datetime | None = None) -> DataFrame:
    """Store the summaries, load the incoming batches, and compare the summaries with
    the loaded orders before and after refreshing them."""
    out_dir = out_dir or run_folder(spark, "stale_summaries")
    refresh_summaries(spark, data_dir, out_dir, as_of)
    load_all(spark, data_dir, out_dir, as_of)
    stale = _differences(Shop(spark, data_dir, as_of, current_dir=out_dir, summary_dir=out_dir), "stale")
    refresh_summaries(spark, data_dir, out_dir, as_of, current_dir=out_dir)
    fresh = _differences(Shop(spark, data_dir, as_of, current_dir=out_dir, summary_dir=out_dir), "fresh")
    return stale.join(fresh, "check_name")


SUMMARY_KEYS = {"customer_summary": "customer_id", "product_summary": "product_id", "daily_sales_summary": "sale_date",
                "monthly_sales_summary": "month"}


def incremental_summary_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                as_of: datetime | None = None) -> DataFrame:
    """Store the summaries, load the incoming batches, then recompute only the customers, products,
    days and months that the load touched, and count the rows added and changed.

    The loaded tables and the updated summaries are in ``out_dir``, the earlier summaries in its
    folder ``before``.  Running it again with the same ``out_dir``, also after a stop, ends the same way.
    """
    out_dir = out_dir or run_folder(spark, "incremental_summaries")
    earlier = f"{out_dir}/before"
    if any(load_table(spark, earlier, name) is None for name in SUMMARY_KEYS):
        refresh_summaries(spark, data_dir, earlier, as_of)
    load_all(spark, data_dir, out_dir, as_of)
    old, new = Shop(spark, data_dir, as_of, summary_dir=earlier), Shop(spark, data_dir, as_of, current_dir=out_dir)
    save_table(new.orders.join(old.stored_orders.select("order_id"), "order_id", "left_anti"), out_dir, "new_orders")
    added = load_table(spark, out_dir, "new_orders")
    days = [r.day for r in summaries.delivered(added).select(F.to_date("order_date").alias("day")).distinct().collect()]

    customers = refresh.changed_keys(old.customers, new.customers, "customer_id",
                                     ["first_name", "last_name", "email", "city", "state"])
    products = refresh.changed_keys(old.products, new.products, "product_id",
                                    ["product_name", "category", "brand", "price", "cost"])
    renewed = {
        "customer_summary": refresh.renew_entities(old.customer_summary(), "customer_id", summaries.customer_summary,
                                                   customers, new.customers, new.orders, added, as_of),
        "product_summary": refresh.renew_entities(old.product_summary(), "product_id", summaries.product_summary,
                                                  products, new.products, new.orders, added, as_of),
        "daily_sales_summary": refresh.renew_days(old.daily_sales_summary(), new.orders, days, as_of),
        "monthly_sales_summary": refresh.renew_months(old.monthly_sales_summary(), new.orders, days, as_of),
    }
    report = []
    for name, summary in renewed.items():
        save_table(summary, out_dir, name)
        report.append(refresh.compare(load_table(spark, earlier, name), load_table(spark, out_dir, name),
                                      SUMMARY_KEYS[name]).select(F.lit(name).alias("summary_name"), "*"))
    return evaluated(reduce(DataFrame.unionByName, report))
