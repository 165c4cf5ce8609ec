"""Column expressions shared by the jobs."""

from tillroll.functions.columns import (
    as_of_date,
    as_of_literal,
    exact_mean,
    is_delivered,
    r2,
    ratio_pct,
)
from tillroll.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_integer,
    parse_timestamp,
)

__all__ = [
    "as_of_date", "as_of_literal", "exact_mean", "is_delivered", "r2", "ratio_pct",
    "parse_date", "parse_decimal", "parse_integer", "parse_timestamp",
]
