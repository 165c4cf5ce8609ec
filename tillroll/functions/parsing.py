"""Strict parsing of raw CSV text into the table types.

Every parser returns NULL for NULL input and for text that does not parse; the
caller tells the two apart with :func:`parse_failed`.  Patterns are checked
first so that no lenient cast accepts text the table would refuse (a cast
alone would take ``1.5`` as an integer in some engines, or a date with one-digit
month).  The casts then reject impossible values such as 2024-02-30 or an
integer beyond the column's range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integer text, optionally signed, with surrounding spaces allowed.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
# Plain decimal text: a dot, no digit grouping, at most two places.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"
# Calendar date and timestamp text.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _guarded(text: Column, pattern: str, value: Column) -> Column:
    return F.when(text.rlike(pattern), value)


def parse_integer(text: Column, dtype: T.DataType = T.LongType()) -> Column:
    return _guarded(text, INTEGER_TEXT, F.trim(text).try_cast(dtype))


def parse_decimal(text: Column, dtype: T.DecimalType = T.DecimalType(10, 2)) -> Column:
    return _guarded(text, DECIMAL_TEXT, text.try_cast(dtype))


def parse_date(text: Column) -> Column:
    return _guarded(text, DATE_TEXT, text.try_cast(T.DateType()))


def parse_timestamp(text: Column) -> Column:
    return _guarded(text, TIMESTAMP_TEXT, text.try_cast(T.TimestampNTZType()))


def parse_failed(text: Column, parsed: Column) -> Column:
    """True when a present cell did not parse."""
    return text.isNotNull() & parsed.isNull()


PARSERS = {
    "long": lambda c: parse_integer(c, T.LongType()),
    "int": lambda c: parse_integer(c, T.IntegerType()),
    "decimal(10,2)": lambda c: parse_decimal(c, T.DecimalType(10, 2)),
    "decimal(12,2)": lambda c: parse_decimal(c, T.DecimalType(12, 2)),
    "date": parse_date,
    "timestamp": parse_timestamp,
}
