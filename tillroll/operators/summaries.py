"""Customer, product, daily and monthly sales summaries.

All inputs are current rows (see :mod:`tillroll.operators.current`).  Measures
are taken over Delivered orders.  Orders are aggregated by their key *before*
joining the dimension, so the join sees one row per customer or product and a
customer with a large share of all orders costs one partial-aggregate row per
map task, not a skewed join partition.

Since current rows hold one row per ``order_id``, a distinct count of order
ids equals a count of them; the jobs use the plain count and save Spark an
extra expansion of the rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import (
    MONEY,
    as_of_date,
    as_of_literal,
    exact_mean,
    is_delivered,
    r2,
    ratio_pct,
    when_chain,
)


def delivered(orders: DataFrame) -> DataFrame:
    return orders.filter(is_delivered())


def customer_status(days: F.Column) -> F.Column:
    """Activity from days since the last purchase; no purchase means Churned."""
    return when_chain([(days <= 30, "Active"), (days <= 90, "At Risk")], "Churned")


def customer_name(first: str = "first_name", last: str = "last_name") -> F.Column:
    """First and last name joined by one space; NULL if either is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def _customer_orders(orders: DataFrame) -> DataFrame:
    return (delivered(orders)
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("total_amount").alias("total_spent"),
                 F.count("total_amount").alias("_amounts"),
                 F.min("order_date").alias("first_purchase_date"),
                 F.max("order_date").alias("last_purchase_date"),
                 F.countDistinct("product_id").alias("unique_products_purchased")))


def customer_summary(customers: DataFrame, orders: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """One row per customer, buyers or not, over Delivered orders."""
    per_customer = _customer_orders(orders)
    days = F.datediff(as_of_date(as_of), F.to_date("last_purchase_date"))
    return (customers.select("customer_id", "first_name", "last_name", "email", "city", "state")
            .join(per_customer, "customer_id", "left")
            .select(
                "customer_id",
                customer_name().alias("customer_name"),
                "email", "city", "state",
                F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                F.coalesce("total_spent", F.lit(0)).cast(MONEY).alias("total_spent"),
                F.coalesce(exact_mean(F.col("total_spent"), F.col("_amounts")).cast("double"),
                           F.lit(0.0)).alias("avg_order_value"),
                "first_purchase_date", "last_purchase_date",
                days.alias("days_since_last_order"),
                F.coalesce("unique_products_purchased", F.lit(0)).cast("bigint")
                 .alias("unique_products_purchased"),
                customer_status(days).alias("customer_status"),
                as_of_literal(as_of).alias("last_updated")))


def _product_orders(orders: DataFrame) -> DataFrame:
    return (delivered(orders)
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("times_sold"),
                 F.count("order_id").alias("total_orders"),
                 F.sum("quantity").alias("total_units_sold"),
                 F.sum("total_amount").alias("total_revenue"),
                 F.count("total_amount").alias("_amounts"),
                 F.countDistinct("customer_id").alias("unique_customers"),
                 F.min("order_date").alias("first_sold_date"),
                 F.max("order_date").alias("last_sold_date")))


def catalogue_margin_pct() -> F.Column:
    """(price - cost) / price * 100 from catalogue values; NULL if either is
    missing or the price is 0."""
    return r2(ratio_pct(F.col("price") - F.col("cost"), F.col("price")))


def product_summary(products: DataFrame, orders: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """One row per product, sold or not, over Delivered orders."""
    zero = F.lit(0)
    return (products.select("product_id", "product_name", "category", "brand", "price", "cost")
            .join(_product_orders(orders), "product_id", "left")
            .select(
                "product_id", "product_name", "category", "brand", "price",
                F.coalesce("times_sold", zero).cast("bigint").alias("times_sold"),
                F.coalesce("total_orders", zero).cast("bigint").alias("total_orders"),
                F.coalesce("total_units_sold", zero).cast("bigint").alias("total_units_sold"),
                F.coalesce("total_revenue", zero).cast(MONEY).alias("total_revenue"),
                F.coalesce("unique_customers", zero).cast("bigint").alias("unique_customers"),
                catalogue_margin_pct().alias("profit_margin_pct"),
                as_of_literal(as_of).alias("last_updated")))


def _period_measures(extra: list[F.Column] | None = None) -> list[F.Column]:
    return [F.count(F.lit(1)).alias("total_orders"),
            F.countDistinct("customer_id").alias("unique_customers"),
            F.sum("total_amount").alias("total_revenue"),
            F.count("total_amount").alias("_amounts"),
            F.sum("quantity").alias("total_units"),
            *(extra or [])]


def _period_columns(zero_fill: bool) -> list[F.Column]:
    def fill(name: str, dtype) -> F.Column:
        col = F.col(name)
        return (F.coalesce(col, F.lit(0)) if zero_fill else col).cast(dtype).alias(name)

    avg = r2(exact_mean(F.col("total_revenue"), F.col("_amounts")))
    return [F.col("total_orders").cast("bigint"),
            F.col("unique_customers").cast("bigint"),
            fill("total_revenue", MONEY),
            (F.coalesce(avg, F.lit(0)).cast(MONEY) if zero_fill else avg).alias("avg_order_value"),
            fill("total_units", "bigint")]


def daily_sales(orders: DataFrame, extra: list[F.Column] | None = None) -> DataFrame:
    """Delivered orders grouped by calendar day (NULL dates form one group)."""
    return (delivered(orders)
            .groupBy(F.to_date("order_date").alias("sale_date"))
            .agg(*_period_measures(extra)))


def monthly_sales(orders: DataFrame, extra: list[F.Column] | None = None) -> DataFrame:
    """Delivered orders grouped by the first day of their month."""
    return (delivered(orders)
            .groupBy(F.trunc(F.to_date("order_date"), "month").alias("month"))
            .agg(*_period_measures(extra)))


def daily_sales_summary(orders: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """One row per day with a Delivered order; empty days are absent."""
    return daily_sales(orders).select("sale_date", *_period_columns(True),
                                      as_of_literal(as_of).alias("last_updated"))


def growth_pct(current: F.Column, previous: F.Column) -> F.Column:
    """r2((current - previous) / previous * 100); NULL for a NULL or zero previous."""
    return r2(ratio_pct(current - previous, previous))


def previous_in_order(col: str, order_col: str) -> F.Column:
    """Value of ``col`` on the preceding row by ``order_col`` (NULL last).

    The window has no partition: it runs after aggregation, over one row per
    day or month, which stays small however many orders there are.
    """
    return F.lag(col).over(Window.orderBy(F.col(order_col).asc_nulls_last()))


def monthly_measures(orders: DataFrame) -> DataFrame:
    """The measures of each month with a Delivered order, without a look at other months."""
    return monthly_sales(orders).select("month", *_period_columns(True))


def with_growth(months: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Monthly measures with the revenue of the month before and the growth from there."""
    return (months
            .withColumn("prev_month_revenue", previous_in_order("total_revenue", "month").cast(MONEY))
            .select("month", "total_orders", "unique_customers", "total_revenue", "avg_order_value",
                    "total_units", "prev_month_revenue",
                    growth_pct(F.col("total_revenue"), F.col("prev_month_revenue")).alias("mom_growth_pct"),
                    as_of_literal(as_of).alias("last_updated")))


def monthly_sales_summary(orders: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """One row per month with a Delivered order, with month-over-month growth."""
    return with_growth(monthly_measures(orders), as_of)


def customer_recency_per_order(customers: DataFrame, orders: DataFrame,
                               as_of: datetime | None = None) -> DataFrame:
    """Per customer, Delivered counts, spend and dates, with the days since the
    last purchase spread over the order count.  No zero fill for sums."""
    per_customer = _customer_orders(orders)
    days = F.datediff(as_of_date(as_of), F.to_date("last_purchase_date"))
    return (customers.select("customer_id", "first_name", "last_name", "email")
            .join(per_customer, "customer_id", "left")
            .select(
                "customer_id",
                customer_name().alias("customer_name"),
                "email",
                F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                F.col("total_spent").cast(MONEY),
                exact_mean(F.col("total_spent"), F.col("_amounts")).cast("double").alias("avg_order_value"),
                "last_purchase_date", "first_purchase_date",
                r2(exact_mean(days.cast(T.DecimalType(20, 0)), F.col("total_orders")))
                 .alias("days_since_purchase")))


def product_unit_economics(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product, Delivered sales rows, quantities, revenue, realised price,
    last sale and revenue per order; sums and ratios NULL when unsold."""
    return (products.select("product_id", "product_name", "category", "price")
            .join(_product_orders(orders), "product_id", "left")
            .select(
                "product_id", "product_name", "category", "price",
                F.coalesce("times_sold", F.lit(0)).cast("bigint").alias("total_units_sold"),
                F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                F.col("total_units_sold").cast("bigint").alias("quantity_sold"),
                F.col("total_revenue").cast(MONEY),
                r2(F.try_divide(F.col("total_revenue"), F.col("total_units_sold").cast(T.DecimalType(20, 0))))
                 .alias("avg_price_sold"),
                "last_sold_date",
                r2(exact_mean(F.col("total_revenue"), F.col("times_sold"))).alias("revenue_per_order")))


def daily_revenue_per_order(orders: DataFrame) -> DataFrame:
    """Daily Delivered sales keyed as ``date`` with revenue per order; sums stay
    NULL when every value is NULL."""
    return (daily_sales(orders)
            .select(F.col("sale_date").alias("date"), *_period_columns(False),
                    r2(exact_mean(F.col("total_revenue"), F.col("total_orders"))).alias("revenue_per_order")))


def product_profitability(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product, Delivered sales with cost, profit, margins and averages."""
    units = F.col("total_units_sold").cast(T.DecimalType(20, 0))
    revenue = F.col("total_revenue")
    return (products.select("product_id", "product_name", "category", "subcategory", "brand",
                            "price", "cost")
            .join(_product_orders(orders), "product_id", "left")
            .withColumn("times_sold", F.coalesce("times_sold", F.lit(0)).cast("bigint"))
            .withColumn("total_units_sold", F.coalesce("total_units_sold", F.lit(0)).cast("bigint"))
            .withColumn("total_revenue", F.coalesce("total_revenue", F.lit(0)).cast(MONEY))
            .select(
                "product_id", "product_name", "category", "subcategory", "brand", "price", "cost",
                "times_sold", "total_units_sold", "total_revenue",
                r2(units * (F.col("price") - F.col("cost"))).alias("total_profit"),
                r2(ratio_pct(revenue - units * F.col("cost"), F.nullif(revenue, F.lit(0))))
                 .alias("profit_margin_pct"),
                r2(exact_mean(units, F.col("times_sold"))).alias("avg_quantity_per_order"),
                r2(exact_mean(revenue, F.col("times_sold"))).alias("avg_order_value"),
                "first_sold_date", "last_sold_date"))


def period_sales_detail(orders: DataFrame, grain: str = "day") -> DataFrame:
    """Delivered sales per day or month with products sold, smallest and
    largest order and a text label of the period."""
    if grain not in ("day", "month"):
        raise ValueError("grain must be 'day' or 'month'")
    day = F.to_date("order_date")
    start = day if grain == "day" else F.trunc(day, "month")
    label_format = "yyyy-MM-dd" if grain == "day" else "yyyy-MM"
    return (delivered(orders)
            .groupBy(start.alias("period_start"))
            .agg(*_period_measures([F.countDistinct("product_id").alias("products_sold"),
                                    F.min("total_amount").alias("min_order_value"),
                                    F.max("total_amount").alias("max_order_value")]))
            .select("period_start",
                    F.date_format("period_start", label_format).alias("period_label"),
                    F.col("total_orders").cast("bigint"),
                    F.col("unique_customers").cast("bigint"),
                    F.col("products_sold").cast("bigint"),
                    F.col("total_revenue").cast(MONEY),
                    r2(exact_mean(F.col("total_revenue"), F.col("_amounts"))).alias("avg_order_value"),
                    F.col("total_units").cast("bigint"),
                    "min_order_value", "max_order_value"))
