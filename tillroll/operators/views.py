"""Analytical views and rankings over the summaries and base tables.

Views over a summary take the summary DataFrame, so the same view can read a
stored summary or one computed on the fly.  Sorted views break ties by key;
rankings use Spark's distributed top-k (each task keeps its best ``k`` rows)
and number only the ``k`` survivors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import MONEY, exact_mean, is_delivered, r2, ratio_pct, when_chain
from tillroll.operators.summaries import growth_pct, previous_in_order


def spend_tier(spent: Column) -> Column:
    return when_chain([(spent > 500000, "VIP"), (spent > 250000, "Premium")], "Standard")


def revenue_tier(revenue: Column) -> Column:
    return when_chain([(revenue > 1000000, "Bestseller"), (revenue > 500000, "Popular")], "Growing")


def rfm_segment(recency: Column, monetary: Column) -> Column:
    """Recency-and-spend label from fixed thresholds; NULL recency is Lost."""
    return when_chain([
        ((recency <= 30) & (monetary > 500000), "Champions"),
        ((recency <= 30) & (monetary > 250000), "Loyal VIPs"),
        (recency <= 30, "Potential Loyalists"),
        (recency <= 60, "At Risk - High Value"),
        (recency <= 90, "Need Attention"),
        (recency <= 180, "At Risk - Low Value"),
    ], "Lost")


def frequency_band(frequency: Column) -> Column:
    return when_chain([
        (frequency >= 50, "Very Frequent"),
        (frequency >= 20, "Frequent"),
        (frequency >= 10, "Regular"),
        (frequency >= 5, "Occasional"),
    ], "One-time")


def growth_status(growth: Column) -> Column:
    """Label of a rounded growth figure; NULL growth is a significant decline."""
    return when_chain([
        (growth > 20, "Excellent Growth"),
        (growth > 5, "Good Growth"),
        (growth > 0, "Slight Growth"),
        (growth >= -5, "Minor Decline"),
    ], "Significant Decline")


def day_type(day: Column) -> Column:
    """Weekend on Saturday and Sunday (Spark numbers Sunday 1 and Saturday 7)."""
    return F.when(F.dayofweek(day).isin(1, 7), "Weekend").otherwise("Weekday")


def top_customers(customer_summary: DataFrame) -> DataFrame:
    """Active customers with a spend tier, best spenders first."""
    return (customer_summary.filter(F.col("customer_status") == "Active")
            .select("customer_id", "customer_name", "email", "city", "state", "total_orders",
                    "total_spent", "avg_order_value", "days_since_last_order", "customer_status",
                    spend_tier(F.col("total_spent")).alias("customer_tier"))
            .orderBy(F.desc("total_spent"), "customer_id"))


def top_products(product_summary: DataFrame) -> DataFrame:
    """Products sold at least once with a revenue tier, highest revenue first."""
    return (product_summary.filter(F.col("times_sold") > 0)
            .select("product_id", "product_name", "category", "brand", "price", "times_sold",
                    "total_units_sold", "total_revenue", "profit_margin_pct", "unique_customers",
                    revenue_tier(F.col("total_revenue")).alias("product_tier"))
            .orderBy(F.desc("total_revenue"), "product_id"))


def customer_rfm_segments(customer_summary: DataFrame) -> DataFrame:
    """Every customer labelled by recency and spend, and by order frequency."""
    return (customer_summary
            .select("customer_id", "customer_name", "email",
                    F.col("total_orders").alias("frequency"),
                    F.col("days_since_last_order").alias("recency"),
                    F.col("total_spent").alias("monetary"))
            .withColumn("rfm_segment", rfm_segment(F.col("recency"), F.col("monetary")))
            .withColumn("purchase_frequency", frequency_band(F.col("frequency")))
            .orderBy(F.desc("monetary"), "customer_id"))


def sales_trends_daily(daily_summary: DataFrame) -> DataFrame:
    """Daily sales with the previous summarised day's revenue and growth."""
    return (daily_summary
            .withColumn("prev_day_revenue", previous_in_order("total_revenue", "sale_date").cast(MONEY))
            .select("sale_date", "total_orders", "unique_customers", "total_revenue", "avg_order_value",
                    "total_units", "prev_day_revenue",
                    growth_pct(F.col("total_revenue"), F.col("prev_day_revenue")).alias("daily_growth_pct"),
                    day_type(F.col("sale_date")).alias("day_type"))
            .orderBy(F.col("sale_date").desc_nulls_last()))


def monthly_performance(monthly_summary: DataFrame) -> DataFrame:
    """Monthly sales with revenue per customer and a growth label."""
    return (monthly_summary
            .select("month", "total_orders", "unique_customers", "total_revenue", "avg_order_value",
                    "total_units",
                    r2(exact_mean(F.col("total_revenue"), F.col("unique_customers")))
                    .alias("revenue_per_customer"),
                    "mom_growth_pct",
                    growth_status(F.col("mom_growth_pct")).alias("growth_status"))
            .orderBy(F.col("month").desc_nulls_last()))


def category_performance(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Per category as stored: Delivered sales of its products; unsold
    products still count in ``product_count``.

    Orders are first reduced to one row per (product, customer) -- order ids
    are unique among current rows, so counts and sums carry over -- and only
    then joined to the products and grouped by category.
    """
    per_pair = (orders.filter(is_delivered())
                .groupBy("product_id", "customer_id")
                .agg(F.count("order_id").alias("orders"),
                     F.sum("total_amount").alias("revenue"),
                     F.count("total_amount").alias("amounts"),
                     F.sum("quantity").alias("units")))
    # Unsold products are counted apart, so that the join can be an inner one:
    # Spark splits a product that holds a large share of the pairs only there.
    sold = (products.select("product_id", "category").join(per_pair, "product_id")
            .unionByName(products.select("product_id", "category"), allowMissingColumns=True))
    return (sold.groupBy("category")
            .agg(F.sum("orders").alias("total_orders"),
                 F.countDistinct("customer_id").alias("unique_customers"),
                 F.sum("revenue").alias("category_revenue"),
                 F.sum("amounts").alias("_amounts"),
                 F.sum("units").alias("total_units"),
                 F.countDistinct("product_id").alias("product_count"))
            .select("category",
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                    F.col("unique_customers").cast("bigint"),
                    F.col("category_revenue").cast(MONEY),
                    r2(exact_mean(F.col("category_revenue"), F.col("_amounts"))).alias("avg_order_value"),
                    F.col("total_units").cast("bigint"),
                    F.col("product_count").cast("bigint"),
                    r2(exact_mean(F.col("category_revenue"), F.col("product_count")))
                    .alias("revenue_per_product"))
            .orderBy(F.col("category_revenue").desc_nulls_first(), "category"))


def payment_method_analysis(orders: DataFrame) -> DataFrame:
    """Per payment method, Delivered sales; the share is of all orders."""
    all_orders = orders.agg(F.count(F.lit(1)).alias("_all"))
    per_method = (orders.filter(is_delivered())
                  .groupBy("payment_method")
                  .agg(F.count(F.lit(1)).alias("total_transactions"),
                       F.sum("total_amount").alias("total_revenue"),
                       F.count("total_amount").alias("_amounts"),
                       F.countDistinct("customer_id").alias("unique_customers")))
    return (per_method.crossJoin(F.broadcast(all_orders))
            .select("payment_method",
                    F.col("total_transactions").cast("bigint"),
                    F.col("total_revenue").cast(MONEY),
                    r2(exact_mean(F.col("total_revenue"), F.col("_amounts"))).alias("avg_transaction_value"),
                    r2(ratio_pct(F.col("total_transactions").cast("decimal(20,0)"), F.col("_all")))
                    .alias("percentage_of_orders"),
                    F.col("unique_customers").cast("bigint"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("payment_method").asc_nulls_last()))


def order_status_distribution(orders: DataFrame) -> DataFrame:
    """Per order status as stored, over all orders: count, share, revenue."""
    all_orders = orders.agg(F.count(F.lit(1)).alias("_all"))
    per_status = (orders.groupBy("order_status")
                  .agg(F.count(F.lit(1)).alias("order_count"),
                       F.sum("total_amount").alias("revenue_impact"),
                       F.countDistinct("customer_id").alias("affected_customers")))
    return (per_status.crossJoin(F.broadcast(all_orders))
            .select("order_status",
                    F.col("order_count").cast("bigint"),
                    r2(ratio_pct(F.col("order_count").cast("decimal(20,0)"), F.col("_all"))).alias("percentage"),
                    F.col("revenue_impact").cast(MONEY),
                    F.col("affected_customers").cast("bigint"))
            .orderBy(F.desc("order_count"), F.col("order_status").asc_nulls_last()))


def ranked(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` runs as a distributed top-k; the numbering window then
    sees only the ``k`` surviving rows.
    """
    top = df.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
               .select("rank", *columns))


def top_spenders(customer_summary: DataFrame, k: int = 5) -> DataFrame:
    return ranked(customer_summary, [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()], k,
                  ["customer_id", "customer_name", "total_spent", "total_orders"])


def top_revenue_products(product_summary: DataFrame, k: int = 5) -> DataFrame:
    return ranked(product_summary, [F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc()], k,
                  ["product_id", "product_name", "total_revenue", "times_sold"])


def top_sales_days(daily_summary: DataFrame, k: int = 5) -> DataFrame:
    return ranked(daily_summary, [F.col("total_revenue").desc_nulls_last(), F.col("sale_date").asc_nulls_last()],
                  k, ["sale_date", "total_revenue", "total_orders"])


def revenue_trend(monthly_summary: DataFrame) -> DataFrame:
    """The monthly revenue series with growth, newest month first."""
    return (monthly_summary.select("month", "total_revenue", "mom_growth_pct")
            .orderBy(F.col("month").desc_nulls_last()))


def top_customers_all_orders(customers: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest order totals over every status.

    Orders are summed per customer before the join, so the join sees one row
    per customer.
    """
    spend = (orders.groupBy("customer_id")
             .agg(F.sum("total_amount").alias("total_spent")))
    joined = (spend.join(customers.select("customer_id", "first_name", "last_name"), "customer_id", "inner")
              .withColumn("total_spent", F.col("total_spent").cast(MONEY)))
    return ranked(joined, [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()], k,
                  ["customer_id", "first_name", "last_name", "total_spent"])
