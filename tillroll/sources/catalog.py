"""Named views over the shop's tables, summaries and analytical views, and
parameterised SQL over them.

``register_views`` makes everything queryable by name in the session, the way
an analyst would query a database: ``customers``, ``products``, ``orders``
(current rows), the four summaries and the eight analytical views.  The views
are lazy plans; Spark computes only what a query touches.
"""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import views
from tillroll.plans.common import Shop

VIEW_NAMES = ("customers", "products", "orders", "customer_summary", "product_summary", "daily_sales_summary",
              "monthly_sales_summary", "top_customers", "top_products", "customer_rfm_segments",
              "sales_trends_daily", "monthly_performance", "category_performance", "payment_method_analysis",
              "order_status_distribution")


def register_views(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                   current_dir: str | None = None, summary_dir: str | None = None) -> list[str]:
    """Register the tables, summaries and views of ``data_dir`` as temporary
    views; returns their names.

    ``current_dir`` and ``summary_dir`` name a snapshot and refreshed summaries to
    read instead of working them out again from the stored tables.
    """
    shop = Shop(spark, data_dir, as_of, current_dir, summary_dir)
    customer, product = shop.customer_summary(), shop.product_summary()
    daily, monthly = shop.daily_sales_summary(), shop.monthly_sales_summary()
    frames = {
        "customers": shop.customers, "products": shop.products, "orders": shop.orders,
        "customer_summary": customer, "product_summary": product,
        "daily_sales_summary": daily, "monthly_sales_summary": monthly,
        "top_customers": views.top_customers(customer),
        "top_products": views.top_products(product),
        "customer_rfm_segments": views.customer_rfm_segments(customer),
        "sales_trends_daily": views.sales_trends_daily(daily),
        "monthly_performance": views.monthly_performance(monthly),
        "category_performance": views.category_performance(shop.products, shop.orders),
        "payment_method_analysis": views.payment_method_analysis(shop.orders),
        "order_status_distribution": views.order_status_distribution(shop.orders),
    }
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return list(frames)


def sql_query(spark: SparkSession, text: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run SQL over registered views with named parameters (``:name``); values
    are bound, never pasted into the text."""
    return spark.sql(text, args=args or {})
