"""Summaries brought up to date after a load by recomputing only what it touched.

A load changes the summary of a customer or product if its details changed or a
new Delivered order names it, and that of a day or month if a new Delivered order
falls into it.  Only those are recomputed, from all their orders, so distinct
buyers are exact; every other stored row is kept.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators import summaries


def changed_keys(before: DataFrame, after: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys of the rows of ``after`` that are new or differ from ``before`` in one of ``columns``."""
    old = before.select(F.col(key).alias("_key"), F.struct(*columns).alias("_old"))
    new = after.select(key, F.struct(*columns).alias("_new"))
    return (new.join(old, F.col(key) == F.col("_key"), "left")
            .where(~F.col("_new").eqNullSafe(F.col("_old"))).select(key))


def in_periods(column: str, starts: list[date], grain: str) -> Column:
    """Whether a time lies in one of the days or months that begin at ``starts``, as ranges that reach the scan."""
    def end(start: date) -> date:
        return start + timedelta(days=1) if grain == "day" else (start + timedelta(days=32)).replace(day=1)

    time = F.col(column)
    tests = [(time >= F.lit(s).cast("timestamp_ntz")) & (time < F.lit(end(s)).cast("timestamp_ntz")) for s in starts]
    return reduce(or_, tests, F.lit(False))


def _replace(old: DataFrame, key: str, touched: DataFrame | list, renewed: DataFrame) -> DataFrame:
    """``old`` with the rows of the ``touched`` keys exchanged for ``renewed``."""
    kept = (old.where(~F.coalesce(F.col(key).isin(touched), F.lit(False))) if isinstance(touched, list)
            else old.join(touched, key, "left_anti"))
    return kept.select(*old.columns).unionByName(renewed)


def renew_entities(old: DataFrame, key: str, summarise, changed: DataFrame, entities: DataFrame, orders: DataFrame,
                   new_orders: DataFrame, as_of: datetime | None) -> DataFrame:
    """A customer or product summary, ``old``, after a load.

    ``changed`` holds the keys whose details changed; ``entities`` and ``orders`` are the loaded tables.
    """
    touched = changed.unionByName(summaries.delivered(new_orders).select(key)).where(F.col(key).isNotNull()).distinct()
    return _replace(old, key, touched, summarise(entities.join(touched, key, "left_semi"),
                                                 orders.join(touched, key, "left_semi"), as_of))


def renew_days(old: DataFrame, orders: DataFrame, days: list[date], as_of: datetime | None) -> DataFrame:
    """The daily summary after a load with Delivered orders on ``days``."""
    touched = orders.where(in_periods("order_date", days, "day"))
    return _replace(old, "sale_date", days, summaries.daily_sales_summary(touched, as_of))


def renew_months(old: DataFrame, orders: DataFrame, days: list[date], as_of: datetime | None) -> DataFrame:
    """The monthly summary after a load with Delivered orders on ``days``; growth follows for the month after, too."""
    months = sorted({day.replace(day=1) for day in days})
    renewed = summaries.monthly_measures(orders.where(in_periods("order_date", months, "month")))
    return summaries.with_growth(_replace(old.select(*renewed.columns), "month", months, renewed), as_of)


def compare(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row: ``rows_before``, ``rows_after``, ``rows_added`` and ``rows_changed`` of two states of a summary.

    A row counts as changed if any figure but the average order and the time of the update differs.
    """
    columns = [c for c in before.columns if c not in (key, "avg_order_value", "last_updated")]
    old = before.select(F.col(key).alias("_key"), F.struct(*columns).alias("old"))
    new = after.select(key, F.struct(*columns).alias("new"))
    both = old.join(new, F.col("_key").eqNullSafe(F.col(key)), "full")
    there = F.col("old").isNotNull() & F.col("new").isNotNull()
    return both.agg(F.count("old").alias("rows_before"), F.count("new").alias("rows_after"),
                    F.count_if(F.col("old").isNull()).alias("rows_added"),
                    F.count_if(there & ~F.col("old").eqNullSafe(F.col("new"))).alias("rows_changed"))
