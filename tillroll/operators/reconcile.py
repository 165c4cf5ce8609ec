"""Audits of the summaries and reconciliations against the orders.

Each result is one small row (or a few), built from global aggregates.  Two
sides of a comparison are always aggregated on their own and only then put
side by side; pairing rows first would multiply both sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import MONEY, exact_mean, is_delivered, r2
from tillroll.operators.quality import Tables, orphans, references


def _side_by_side(*rows: DataFrame) -> DataFrame:
    out = rows[0]
    for row in rows[1:]:
        out = out.crossJoin(F.broadcast(row))
    return out


def audit_customer_summary(customer_summary: DataFrame) -> DataFrame:
    return customer_summary.agg(
        F.lit("customer_summary").alias("table_name"),
        F.count(F.lit(1)).alias("total_records"),
        F.countDistinct("customer_id").alias("unique_customers"),
        r2(F.sum("total_spent")).alias("total_customer_revenue"),
        r2(exact_mean(F.sum(F.col("avg_order_value").cast("decimal(38,18)")),
                      F.count("avg_order_value"))).alias("avg_order_value"),
        F.min("customer_status").alias("min_status"),
        F.max("customer_status").alias("max_status"))


def audit_product_summary(product_summary: DataFrame) -> DataFrame:
    return product_summary.agg(
        F.lit("product_summary").alias("table_name"),
        F.count(F.lit(1)).alias("total_products"),
        F.sum("times_sold").cast("bigint").alias("total_sales"),
        F.sum("total_units_sold").cast("bigint").alias("total_units"),
        r2(F.sum("total_revenue")).alias("total_product_revenue"),
        r2(exact_mean(F.sum("profit_margin_pct"), F.count("profit_margin_pct"))).alias("avg_profit_margin"),
        F.countDistinct("category").alias("categories"))


def audit_daily_summary(daily_summary: DataFrame) -> DataFrame:
    return daily_summary.agg(
        F.lit("daily_sales_summary").alias("table_name"),
        F.count(F.lit(1)).alias("total_days"),
        F.min("sale_date").alias("earliest_date"),
        F.max("sale_date").alias("latest_date"),
        F.sum("total_orders").cast("bigint").alias("cumulative_orders"),
        r2(F.sum("total_revenue")).alias("total_daily_revenue"),
        r2(exact_mean(F.sum("avg_order_value"), F.count("avg_order_value"))).alias("average_aov"))


def audit_monthly_summary(monthly_summary: DataFrame) -> DataFrame:
    return monthly_summary.agg(
        F.lit("monthly_sales_summary").alias("table_name"),
        F.count(F.lit(1)).alias("total_months"),
        F.min("month").alias("earliest_month"),
        F.max("month").alias("latest_month"),
        F.sum("total_orders").cast("bigint").alias("total_monthly_orders"),
        r2(F.sum("total_revenue")).alias("total_monthly_revenue"),
        r2(exact_mean(F.sum("mom_growth_pct"), F.count("mom_growth_pct"))).alias("avg_mom_growth"))


def cross_summary_consistency(daily_summary: DataFrame, monthly_summary: DataFrame,
                              customer_summary: DataFrame) -> DataFrame:
    """Revenue and order totals of three summaries side by side, no verdict."""
    def totals(df: DataFrame, revenue: str, prefix: str) -> DataFrame:
        return df.agg(r2(F.sum(revenue)).alias(f"{prefix}_revenue"),
                      F.sum("total_orders").cast(MONEY).alias(f"{prefix}_orders"))

    both = _side_by_side(totals(daily_summary, "total_revenue", "daily"),
                         totals(monthly_summary, "total_revenue", "monthly"),
                         totals(customer_summary, "total_spent", "customer"))
    return both.select(F.inline(F.array(
        F.struct(F.lit("Revenue Consistency").alias("check_name"),
                 F.col("daily_revenue").alias("daily_total"),
                 F.col("monthly_revenue").alias("monthly_total"),
                 F.col("customer_revenue").alias("customer_total")),
        F.struct(F.lit("Order Consistency").alias("check_name"),
                 F.col("daily_orders").alias("daily_total"),
                 F.col("monthly_orders").alias("monthly_total"),
                 F.col("customer_orders").alias("customer_total")))))


def reconcile_daily_revenue(daily_summary: DataFrame, orders: DataFrame) -> DataFrame:
    """Daily summary revenue against Delivered orders on the summarised days.

    The summary holds one row per day, so the semi join's right side stays
    small; Spark broadcasts it once its real size is known.
    """
    days = daily_summary.select("sale_date").filter(F.col("sale_date").isNotNull())
    matched = (orders.filter(is_delivered())
               .withColumn("sale_date", F.to_date("order_date"))
               .join(days, "sale_date", "left_semi"))
    daily = daily_summary.agg(F.sum("total_revenue").alias("daily_raw"))
    order = matched.agg(F.sum("total_amount").alias("order_raw"))
    diff = F.abs(F.coalesce("daily_raw", F.lit(0)) - F.coalesce("order_raw", F.lit(0)))
    return (_side_by_side(daily, order)
            .select(r2(F.col("daily_raw")).alias("daily_sum"),
                    r2(F.col("order_raw")).alias("order_sum"),
                    diff.cast(MONEY).alias("difference"),
                    F.when(diff < 1, "PASS").otherwise("WARNING").alias("status")))


def monthly_coverage(monthly_summary: DataFrame) -> DataFrame:
    return monthly_summary.agg(
        F.count(F.lit(1)).alias("total_months"),
        F.count("mom_growth_pct").alias("months_with_growth"),
        F.min("month").alias("earliest_month"),
        F.max("month").alias("latest_month"),
        F.lit("PASS").alias("status"))


def reconcile_customer_orders(customer_summary: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders counted in the customer summary against all Delivered orders."""
    summary = customer_summary.agg(F.count(F.lit(1)).alias("customers"),
                                   F.sum("total_orders").cast("bigint").alias("orders_in_summary"))
    actual = orders.filter(is_delivered()).agg(F.count(F.lit(1)).alias("actual_orders"))
    diff = F.abs(F.coalesce("orders_in_summary", F.lit(0)) - F.col("actual_orders"))
    return (_side_by_side(summary, actual)
            .select("customers", "orders_in_summary", "actual_orders",
                    diff.cast("bigint").alias("difference"),
                    F.when(diff == 0, "PASS").otherwise("WARNING").alias("status")))


def reconcile_product_revenue(product_summary: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue in the product summary against all Delivered order revenue."""
    summary = product_summary.agg(F.count(F.lit(1)).alias("products"),
                                  F.sum("total_revenue").cast(MONEY).alias("product_revenue"))
    actual = orders.filter(is_delivered()).agg(F.sum("total_amount").cast(MONEY).alias("actual_revenue"))
    diff = F.abs(F.coalesce("product_revenue", F.lit(0)) - F.coalesce("actual_revenue", F.lit(0)))
    return (_side_by_side(summary, actual)
            .select("products", "product_revenue", "actual_revenue",
                    diff.cast(MONEY).alias("difference"),
                    F.when(diff < 1, "PASS").otherwise("WARNING").alias("status")))


def verification_statuses(daily: DataFrame, monthly: DataFrame, customer: DataFrame,
                          product: DataFrame) -> DataFrame:
    """The four verification checks of a refresh as (check_name, status)."""
    parts = [("daily_vs_orders", daily), ("monthly_consistency", monthly),
             ("customer_reconciliation", customer), ("product_revenue", product)]
    rows = [df.select(F.lit(name).alias("check_name"), "status") for name, df in parts]
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    return out


def batch_metrics(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Headline figures of a batch of orders (every status) and products."""
    complete = (F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
                & F.col("total_amount").isNotNull())
    discount = F.when(complete, F.col("quantity") * F.col("unit_price") - F.col("total_amount"))
    order_side = orders.agg(
        F.sum("total_amount").cast(MONEY).alias("total_revenue"),
        F.sum(discount).cast(MONEY).alias("total_discount"),
        exact_mean(F.sum("total_amount"), F.count("total_amount")).cast("double").alias("avg_order_value"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.countDistinct("product_id").alias("products_sold"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    product_side = products.agg(
        F.countDistinct("category").alias("categories"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))
    return _side_by_side(order_side, product_side)


def table_row_counts(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Row count per named table; a table given as ``None`` (missing or
    unreadable) reports 0."""
    rows = []
    for name, df in tables.items():
        if df is None:
            rows.append(spark.createDataFrame([(name, 0)], "table_name string, row_count bigint"))
        else:
            rows.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    return out


def verify_load(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Row counts, orphan orders and revenue over every status after a load."""
    counts = _side_by_side(
        customers.agg(F.count(F.lit(1)).alias("customers")),
        products.agg(F.count(F.lit(1)).alias("products")),
        orders.agg(F.count(F.lit(1)).alias("orders"),
                   F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("total_revenue")),
        references(Tables(customers, products, orders)).agg(
            orphans("customer_id").alias("orphan_customer_orders"),
            orphans("product_id").alias("orphan_product_orders")))
    return counts.select("customers", "products", "orders", "orphan_customer_orders",
                         "orphan_product_orders", "total_revenue")
