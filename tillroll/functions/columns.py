"""Money, ratio, date and label expressions.

Money stays decimal end to end.  Averages are taken as ``sum / count`` in
decimal and rounded once, half away from zero, so that no intermediate
rounding can move a half cent (Spark's ``avg`` of a decimal keeps only six
places before the final round).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import DELIVERED

MONEY = T.DecimalType(22, 2)

# Reference time of the shop's order data (orders run to 2024-06-29); jobs take
# the run's own time as ``as_of`` and fall back to this one.
AS_OF = datetime(2024, 6, 30)


def as_of_literal(as_of: datetime | None) -> Column:
    """``as_of`` as a zone-less timestamp literal."""
    return F.lit(as_of or AS_OF).cast(T.TimestampNTZType())


def as_of_date(as_of: datetime | None) -> Column:
    return F.to_date(as_of_literal(as_of))


def r2(col: Column, dtype: T.DataType = MONEY) -> Column:
    """Round half away from zero to two places and fix the result type."""
    return F.round(col, 2).cast(dtype)


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` in exact decimal; NULL when count is 0 or NULL."""
    return F.try_divide(total, count.cast(T.DecimalType(20, 0)))


def ratio_pct(part: Column, whole: Column) -> Column:
    """``part * 100 / whole``; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(part * F.lit(100), whole)


def is_delivered(status: Column | None = None) -> Column:
    """Orders that reached the customer: status exactly ``Delivered``."""
    return (status if status is not None else F.col("order_status")) == F.lit(DELIVERED)


def when_chain(cases: list[tuple[Column, str]], default: str) -> Column:
    """First matching case wins; a NULL test falls through to the default."""
    expr = None
    for test, label in cases:
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr.otherwise(default)
