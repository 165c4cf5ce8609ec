"""How long stock lasts, and how long customers stay."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import MONEY, as_of_literal, r2, ratio_pct
from tillroll.operators.summaries import delivered


def stock_cover(products: DataFrame, orders: DataFrame, as_of: datetime | None = None,
                window_days: int = 30) -> DataFrame:
    """Days that each product's stock lasts at the sales of the last ``window_days``.

    A negative stock counts as none.  ``days_of_cover`` is NULL for an unknown
    stock and for products without sales in the window.
    """
    now = as_of_literal(as_of)
    start = (now - F.make_dt_interval(days=F.lit(window_days))).cast(T.TimestampNTZType())
    sold = (delivered(orders).where((F.col("order_date") > start) & (F.col("order_date") <= now))
            .groupBy("product_id").agg(F.sum("quantity").alias("units")))
    stock = F.when(F.col("stock_quantity") < 0, 0).otherwise(F.col("stock_quantity"))
    return (products.select("product_id", "product_name", "category", "stock_quantity")
            .join(sold, "product_id", "left")
            .select("product_id", "product_name", "category", "stock_quantity",
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units_sold"),
                    F.when(F.col("units") > 0, stock.cast("double") * window_days / F.col("units"))
                    .alias("days_of_cover")))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first purchase and month since then: buyers, their share of the cohort, and revenue.

    Orders shrink to one row per customer and month first, so a customer with
    very many orders weighs no more than any other afterwards.
    """
    months = (delivered(orders).where("customer_id is not null and order_date is not null")
              .groupBy("customer_id", F.trunc(F.to_date("order_date"), "month").alias("month"))
              .agg(F.sum("total_amount").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = (months.withColumn("cohort_month", first)
               .groupBy("cohort_month", since.alias("months_since_first"))
               .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue")))
    # Everyone of a cohort buys in its first month.
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    share = ratio_pct(F.col("active_customers").cast("decimal(20,0)"), F.col("cohort_size").cast("decimal(20,0)"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since_first", "cohort_size", "active_customers",
        r2(share, T.DecimalType(5, 2)).alias("retention_pct"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))
