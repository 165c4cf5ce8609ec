"""Data quality checks that a user writes as SQL."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal, InvalidOperation
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class CustomCheck:
    """``query`` returns one value, which should equal ``expected``."""
    check_name: str
    query: str
    expected: Any = 0
    severity: str = "ERROR"


#: Checks that run unless the caller gives others.
SHOP_CHECKS = [
    CustomCheck("negative_stock", "SELECT count(*) FROM products WHERE stock_quantity < 0", 0, "WARNING"),
    CustomCheck("cost_above_price", "SELECT count(*) FROM products WHERE cost > price"),
    CustomCheck("payment_methods", "SELECT count(DISTINCT payment_method) FROM orders", 5, "WARNING"),
    CustomCheck("first_order_day", "SELECT to_date(min(order_date)) FROM orders", "2024-01-01"),
    CustomCheck("loyalty_points", "SELECT sum(loyalty_points) FROM customers"),
]


def as_text(value: Any) -> str | None:
    if isinstance(value, bool):
        return str(value).lower()
    return format(value, "f") if isinstance(value, Decimal) else None if value is None else str(value)


def equals(expected: Any, actual: Any) -> bool:
    """Numbers are equal by value, all else by its text; NULL equals only NULL."""
    if expected is None or actual is None:
        return expected is actual
    if any(isinstance(v, (int, float, Decimal)) and not isinstance(v, bool) for v in (expected, actual)):
        try:
            return Decimal(as_text(expected)) == Decimal(as_text(actual))
        except InvalidOperation:
            return False
    return as_text(expected) == as_text(actual)


def run_check(session: SparkSession, check: CustomCheck) -> tuple[str, str, str, str | None, str | None]:
    """Name, severity, status, expected and actual value of one check.

    The status is ERROR if the query cannot run or returns no row.
    """
    try:
        row = session.sql(check.query).first()
    except (PySparkException, Py4JJavaError):
        row = None
    actual = row[0] if row else None
    status = "ERROR" if not row else "PASS" if equals(check.expected, actual) else "FAIL"
    return check.check_name, check.severity, status, as_text(check.expected), as_text(actual)
