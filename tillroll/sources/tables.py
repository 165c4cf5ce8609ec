"""Reading the stored tables of a data folder.

A data folder holds one parquet table per name (``<folder>/<name>.parquet``).
Reads are lazy; filters and column choices made later reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import CUSTOMERS, FEED_SCHEMAS, ORDERS, PRODUCTS, TableSpec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_base(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """A base table as stored, repeated rows included, read with its declared
    schema (no schema inference from file footers)."""
    return spark.read.schema(spec.schema).parquet(table_path(data_dir, spec.stored))


def stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_base(spark, data_dir, CUSTOMERS)


def stored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_base(spark, data_dir, PRODUCTS)


def stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_base(spark, data_dir, ORDERS)


def read_feed(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """A raw feed with its declared layout: batch, line and text cells."""
    return spark.read.schema(FEED_SCHEMAS[spec.feed]).parquet(table_path(data_dir, spec.feed))
