"""Row-level cleaning and deletion, each a DataFrame-to-DataFrame function.

None of these runs as part of a default load; a caller applies them and writes
the result to a new location (a table that a plan reads must not be
overwritten by the same plan).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import as_of_literal


def standardize_customers(customers: DataFrame) -> DataFrame:
    """On rows with both names present, strip leading and trailing spaces
    (U+0020 only) from the names and lower-case the email.  Idempotent."""
    named = F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
    return (customers
            .withColumn("email", F.when(named, F.lower("email")).otherwise(F.col("email")))
            .withColumn("first_name", F.when(named, F.trim("first_name")).otherwise(F.col("first_name")))
            .withColumn("last_name", F.when(named, F.trim("last_name")).otherwise(F.col("last_name"))))


def fill_nulls(df: DataFrame, columns: tuple[str, ...] = ("first_name", "last_name", "email"),
               value: str = "UNKNOWN") -> DataFrame:
    """Replace NULL in the given text columns; other columns keep their NULLs."""
    text = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    return df.fillna(value, subset=text)


def drop_duplicated_keys(df: DataFrame, key: str) -> DataFrame:
    """Delete every row of a key that occurs more than once; no survivor.

    Keys are counted with a partial aggregate (a hot key becomes one row per
    task), then the table is anti-joined against the repeated keys.  NULL keys
    never match, so their rows stay.
    """
    repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .filter((F.col("_n") > 1) & F.col(key).isNotNull()).select(key))
    return df.join(repeated, key, "left_anti").select(*df.columns)


def drop_invalid_orders(orders: DataFrame) -> DataFrame:
    """Delete orders with a negative total or a quantity of 0 or less; a total
    of exactly 0 and NULLs stay."""
    bad = (F.col("total_amount") < 0) | (F.col("quantity") <= 0)
    return orders.filter(~F.coalesce(bad, F.lit(False)))


def repair_prices(products: DataFrame, replacement: str = "1000.00") -> DataFrame:
    """Set a price at or below 0 to ``replacement``; NULL prices stay."""
    price_type = products.schema["price"].dataType
    return products.withColumn(
        "price", F.when(F.col("price") <= 0, F.lit(replacement).cast(price_type)).otherwise(F.col("price")))


def clamp_future_dates(orders: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Move an order date after ``as_of`` back to ``as_of``; NULL stays."""
    now = as_of_literal(as_of)
    return orders.withColumn("order_date", F.when(F.col("order_date") > now, now).otherwise(F.col("order_date")))


def cascade_delete(parents: DataFrame, children: DataFrame, key: str,
                   condition: str | F.Column) -> tuple[DataFrame, DataFrame]:
    """Delete the parent keys with any row meeting ``condition`` and every child
    row that references them.  Returns (parents, children) after the delete;
    children with a NULL or unmatched key stay."""
    test = F.expr(condition) if isinstance(condition, str) else condition
    deleted = parents.filter(F.coalesce(test, F.lit(False))).select(key).distinct()
    return (parents.join(deleted, key, "left_anti").select(*parents.columns),
            children.join(deleted, key, "left_anti").select(*children.columns))


def truncate(df: DataFrame) -> DataFrame:
    """The table emptied, schema kept."""
    return df.limit(0)


def append_rows(target: DataFrame, rows: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Append typed rows as they are, no key or conflict handling; appended rows
    get ``created_at`` and ``updated_at`` = ``as_of`` when they lack them."""
    now = as_of_literal(as_of)
    for audit in ("created_at", "updated_at"):
        if audit in target.columns and audit not in rows.columns:
            rows = rows.withColumn(audit, now)
    return target.unionByName(rows.select(*target.columns))
