"""Shared inputs of the query plans: stored and current tables of a data folder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.current import current_customers, current_orders, current_products
from tillroll.operators.quality import Tables
from tillroll.operators.summaries import (
    customer_summary,
    daily_sales_summary,
    monthly_sales_summary,
    product_summary,
)
from tillroll.sources.files import load_table
from tillroll.schemas import CUSTOMERS, ORDERS, PRODUCTS, TableSpec
from tillroll.sources.tables import (
    read_base,
    read_feed,
    read_table,
    stored_customers,
    stored_orders,
    stored_products,
)


def evaluated(report: DataFrame) -> DataFrame:
    """A report computed once, for a caller that also saves it.

    For results of a fixed number of rows only, such as one per rule or column.
    Nothing stays cached, so the next call sees the tables as they are then.
    """
    return report.sparkSession.createDataFrame(report.collect(), report.schema)


@dataclass
class Shop:
    """The shop's tables in one data folder, read lazily.

    ``customers``, ``products`` and ``orders`` are the current rows (one per
    key).  With ``current_dir`` they come from a snapshot written by
    :func:`tillroll.plans.loading.snapshot_current_tables`, already one row per
    key, so no query pays for deduplication again.  With ``summary_dir`` the
    summaries are those that :func:`tillroll.plans.reports.refresh_summaries`
    stored there, as they were at that time.
    """
    spark: SparkSession
    data_dir: str
    as_of: datetime | None = None
    current_dir: str | None = None
    summary_dir: str | None = None

    def _current(self, name: str, stored: DataFrame, dedupe) -> DataFrame:
        snapshot = load_table(self.spark, self.current_dir, name) if self.current_dir else None
        return snapshot if snapshot is not None else dedupe(stored)

    def _summary(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        saved = load_table(self.spark, self.summary_dir, name) if self.summary_dir else None
        return saved if saved is not None else build()

    @cached_property
    def stored_customers(self) -> DataFrame:
        return stored_customers(self.spark, self.data_dir)

    @cached_property
    def stored_products(self) -> DataFrame:
        return stored_products(self.spark, self.data_dir)

    @cached_property
    def stored_orders(self) -> DataFrame:
        return stored_orders(self.spark, self.data_dir)

    @cached_property
    def customers(self) -> DataFrame:
        return self._current("customers", self.stored_customers, current_customers)

    @cached_property
    def products(self) -> DataFrame:
        return self._current("products", self.stored_products, current_products)

    @cached_property
    def orders(self) -> DataFrame:
        return self._current("orders", self.stored_orders, current_orders)

    def feed(self, spec) -> DataFrame:
        return read_feed(self.spark, self.data_dir, spec)

    def customer_summary(self) -> DataFrame:
        return self._summary("customer_summary", lambda: customer_summary(self.customers, self.orders, self.as_of))

    def product_summary(self) -> DataFrame:
        return self._summary("product_summary", lambda: product_summary(self.products, self.orders, self.as_of))

    def daily_sales_summary(self) -> DataFrame:
        return self._summary("daily_sales_summary", lambda: daily_sales_summary(self.orders, self.as_of))

    def monthly_sales_summary(self) -> DataFrame:
        return self._summary("monthly_sales_summary", lambda: monthly_sales_summary(self.orders, self.as_of))

    def _as_found(self, spec: TableSpec) -> DataFrame | None:
        """A stored table with only the columns its files have; None if it cannot be read."""
        try:
            found = set(read_table(self.spark, self.data_dir, spec.stored).columns)
        except PySparkException:
            return None
        stored = read_base(self.spark, self.data_dir, spec)
        return stored.select(*[c for c in stored.columns if c in found])

    def stored_tables(self) -> Tables:
        """Base tables as stored, for quality rules."""
        return Tables(self.stored_customers, self.stored_products, self.stored_orders)

    def tables_as_found(self) -> Tables:
        """Base tables without what is missing, so that only the rules on it report an error."""
        return Tables(self._as_found(CUSTOMERS), self._as_found(PRODUCTS), self._as_found(ORDERS))
