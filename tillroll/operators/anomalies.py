"""Outlier and business-rule detectors.

The z-score detector computes the mean and sample deviation as one global
aggregate, attaches that single row to every input row (a broadcast of one
row), and filters.  There is no global window and nothing is fetched to the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import is_delivered


def _as_number(df: DataFrame, column: str) -> Column:
    """The column as double, with NaN treated as missing."""
    x = F.col(column).cast("double")
    if isinstance(df.schema[column].dataType, (T.FloatType, T.DoubleType)):
        x = F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)
    return x


def zscore_outliers(df: DataFrame, column: str, threshold: float = 3.0) -> DataFrame:
    """Rows whose ``column`` lies strictly more than ``threshold`` sample standard
    deviations from the mean, on either side, with their ``z_score``.

    NULL values are never outliers; nothing is returned with fewer than two
    values or a deviation of 0.
    """
    x = _as_number(df, column)
    stats = df.agg(F.avg(x).alias("_mean"), F.stddev_samp(x).alias("_sd"))
    z = F.try_divide(F.abs(x - F.col("_mean")), F.nullif(F.col("_sd"), F.lit(0.0)))
    return (df.crossJoin(F.broadcast(stats))
            .withColumn("z_score", z)
            .filter(F.col("z_score") > threshold)
            .drop("_mean", "_sd"))


def order_amount_anomalies(orders: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Delivered orders whose amount is a z-score outlier."""
    picked = orders.filter(is_delivered()).select("order_id", "customer_id", "product_id", "total_amount",
                                                  "quantity", "order_date")
    return zscore_outliers(picked, "total_amount", threshold)


def quantity_anomalies(orders: DataFrame, products: DataFrame, limit: int = 5) -> DataFrame:
    """Delivered orders with more than ``limit`` units, with the product name."""
    big = (orders.filter(is_delivered() & (F.col("quantity") > limit))
           .select("order_id", "customer_id", "product_id", "quantity", "total_amount", "order_date"))
    return (big.join(products.select("product_id", "product_name"), "product_id", "inner")
            .select("order_id", "customer_id", "product_id", "product_name", "quantity", "total_amount",
                    "order_date"))


def customer_spend_anomalies(customer_summary: DataFrame, threshold: float = 2.5) -> DataFrame:
    picked = customer_summary.select("customer_id", "customer_name", "total_spent", "total_orders")
    return zscore_outliers(picked, "total_spent", threshold)


def daily_sales_anomalies(daily_summary: DataFrame, threshold: float = 2.0) -> DataFrame:
    picked = daily_summary.select("sale_date", "total_revenue", "total_orders")
    return zscore_outliers(picked, "total_revenue", threshold)


def high_value_orders(orders: DataFrame, sigmas: float = 3.0, k: int = 10) -> DataFrame:
    """Up to ``k`` orders of any status above mean + ``sigmas`` deviations, for
    manual review; the largest amounts are listed first."""
    stats = orders.agg(F.avg(F.col("total_amount").cast("double")).alias("_mean"),
                       F.stddev_samp(F.col("total_amount").cast("double")).alias("_sd"))
    above = (orders.crossJoin(F.broadcast(stats))
             .filter(F.col("total_amount").cast("double") > F.col("_mean") + sigmas * F.col("_sd")))
    return (above.orderBy(F.desc("total_amount"), "order_id").limit(k)
            .select("order_id", F.col("total_amount").alias("amount"), "customer_id",
                    F.lit("Manual review required").alias("action")))


BUSINESS_RULES = (
    (1, "Delivered orders above 200,000"),
    (2, "Customers with more than 20 Delivered orders"),
    (3, "Orders with a total of 0"),
)


def business_rule_violations(orders: DataFrame, customer_summary: DataFrame,
                             large_order: int = 200000, many_orders: int = 20) -> DataFrame:
    order_counts = orders.agg(
        F.count_if(is_delivered() & (F.col("total_amount") > large_order)).alias("v1"),
        F.count_if(F.col("total_amount") == 0).alias("v3"))
    customer_counts = customer_summary.agg(F.count_if(F.col("total_orders") > many_orders).alias("v2"))
    row = order_counts.crossJoin(F.broadcast(customer_counts))
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(rid).cast("int").alias("rule_id"), F.lit(name).alias("rule_name"),
                 F.col(f"v{rid}").cast("bigint").alias("violations"))
        for rid, name in BUSINESS_RULES])))


def anomaly_summary(amount: DataFrame, quantity: DataFrame, spend: DataFrame, daily: DataFrame,
                    rules: DataFrame) -> DataFrame:
    """One row per detector that fired; business rules count rules fired."""
    def counted(df: DataFrame, name: str, severity: str, details: str) -> DataFrame:
        return df.agg(F.lit(name).alias("type"), F.count(F.lit(1)).alias("count"),
                      F.lit(severity).alias("severity"), F.lit(details).alias("details"))

    parts = [
        counted(amount, "Order Amount Outliers", "INFO", "Delivered order amounts beyond 3 standard deviations"),
        counted(quantity, "High Quantity Orders", "INFO", "Delivered orders with more than 5 units"),
        counted(spend, "High-Value Customers", "INFO", "Customer spend beyond 2.5 standard deviations"),
        counted(daily, "Daily Sales Spikes", "INFO", "Daily revenue beyond 2 standard deviations"),
        rules.agg(F.lit("Business Rule Violations").alias("type"),
                  F.count_if(F.col("violations") > 0).alias("count"),
                  F.lit("WARNING").alias("severity"),
                  F.concat_ws(", ", F.array_sort(F.collect_list(F.when(F.col("violations") > 0,
                                                                       F.col("rule_name")))))
                  .alias("details")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("count") > 0)
