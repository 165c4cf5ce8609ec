"""Summaries, views, rankings, audits and reconciliations against reference SQL."""

from __future__ import annotations

import pytest

from comparing import compare_with_sql
from tillroll.plans import reports
from tillroll.plans import reports_sql as sql

CASES = [
    ("customer_summary", sql.CUSTOMER_SUMMARY_SQL, False),
    ("product_summary", sql.PRODUCT_SUMMARY_SQL, False),
    ("daily_sales_summary", sql.DAILY_SALES_SUMMARY_SQL, False),
    ("monthly_sales_summary", sql.MONTHLY_SALES_SUMMARY_SQL, False),
    ("customer_recency_per_order", sql.CUSTOMER_RECENCY_PER_ORDER_SQL, False),
    ("product_unit_economics", sql.PRODUCT_UNIT_ECONOMICS_SQL, False),
    ("daily_revenue_per_order", sql.DAILY_REVENUE_PER_ORDER_SQL, False),
    ("product_profitability", sql.PRODUCT_PROFITABILITY_SQL, False),
    ("period_sales_detail", sql.PERIOD_SALES_DETAIL_SQL, False),
    ("monthly_sales_detail", sql.MONTHLY_SALES_DETAIL_SQL, False),
    ("top_customers", sql.TOP_CUSTOMERS_SQL, True),
    ("top_products", sql.TOP_PRODUCTS_SQL, True),
    ("customer_rfm_segments", sql.CUSTOMER_RFM_SEGMENTS_SQL, True),
    ("sales_trends_daily", sql.SALES_TRENDS_DAILY_SQL, True),
    ("monthly_performance", sql.MONTHLY_PERFORMANCE_SQL, True),
    ("category_performance", sql.CATEGORY_PERFORMANCE_SQL, True),
    ("payment_method_analysis", sql.PAYMENT_METHOD_ANALYSIS_SQL, True),
    ("order_status_distribution", sql.ORDER_STATUS_DISTRIBUTION_SQL, True),
    ("top_spenders", sql.TOP_SPENDERS_SQL, True),
    ("top_revenue_products", sql.TOP_REVENUE_PRODUCTS_SQL, True),
    ("top_sales_days", sql.TOP_SALES_DAYS_SQL, True),
    ("revenue_trend", sql.REVENUE_TREND_SQL, True),
    ("top_customers_all_orders", sql.TOP_CUSTOMERS_ALL_ORDERS_SQL, True),
    ("audit_customer_summary", sql.AUDIT_CUSTOMER_SUMMARY_SQL, False),
    ("audit_product_summary", sql.AUDIT_PRODUCT_SUMMARY_SQL, False),
    ("audit_daily_summary", sql.AUDIT_DAILY_SUMMARY_SQL, False),
    ("audit_monthly_summary", sql.AUDIT_MONTHLY_SUMMARY_SQL, False),
    ("cross_summary_consistency", sql.CROSS_SUMMARY_CONSISTENCY_SQL, False),
    ("reconcile_daily_revenue", sql.RECONCILE_DAILY_REVENUE_SQL, False),
    ("monthly_coverage", sql.MONTHLY_COVERAGE_SQL, False),
    ("reconcile_customer_orders", sql.RECONCILE_CUSTOMER_ORDERS_SQL, False),
    ("reconcile_product_revenue", sql.RECONCILE_PRODUCT_REVENUE_SQL, False),
    ("stock_cover", sql.STOCK_COVER_SQL, False),
    ("cohort_retention", sql.COHORT_RETENTION_SQL, False),
    ("batch_metrics", sql.BATCH_METRICS_SQL, False),
    ("table_row_counts", sql.TABLE_ROW_COUNTS_SQL, False),
    ("verify_aggregations", sql.VERIFY_AGGREGATIONS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,query,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, query, ordered):
    data_dir = request.getfixturevalue(folder)
    compare_with_sql(getattr(reports, name)(spark, data_dir), data_dir, query, ordered=ordered)
