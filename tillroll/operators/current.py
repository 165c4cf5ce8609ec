"""Current rows: one row per key, the version with the latest ``updated_at``.

Stored tables can hold exact copies and several versions of one key.  The
job keeps, per key, the row with the latest ``updated_at`` (then the latest
``created_at``); exact copies collapse to one row.  Versions that tie on both
times are settled deterministically: the most complete row (fewest NULL
cells) wins, then the smallest values column by column.  That tie-break reads
every column.

Few keys have more than one version, so :func:`current` works in two steps: it
finds and stores the repeated keys, from the key column alone, and only settles their
rows.  All other rows pass straight through without a shuffle, and filters and column
choices made later reach their scan.

Spark plans ``row_number() == 1`` with a partial group limit before the
shuffle, so every map task forwards at most one row per key: a key that holds
a large share of the rows does not overload the task that owns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillroll.schemas import CUSTOMERS, ORDERS, PRODUCTS, TableSpec
from tillroll.sources.files import settle

#: Up to so many repeated keys are sent to every executor, where they take some 50 MB.
FEW_KEYS = 1_000_000


def version_order(df: DataFrame, key: str, order_cols: tuple[str, ...] = ("updated_at", "created_at"),
                  settle_ties: bool = True) -> list[F.Column]:
    """Newest version first, as described in the module docstring."""
    order = [F.col(c).desc_nulls_last() for c in order_cols]
    if settle_ties:
        rest = [c for c in df.columns if c != key and c not in order_cols]
        filled = sum((F.col(c).isNotNull().cast("int") for c in rest), F.lit(0))
        order += [filled.desc()] + [F.col(c).asc_nulls_last() for c in rest]
    return order


def current_rows(df: DataFrame, key: str, order_cols: tuple[str, ...] = ("updated_at", "created_at"),
                 settle_ties: bool = True) -> DataFrame:
    window = Window.partitionBy(key).orderBy(*version_order(df, key, order_cols, settle_ties))
    ranked = df.select("*", F.row_number().over(window).alias("_version"))
    return ranked.where(F.col("_version") == 1).select(*df.columns)


def current(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The current rows of a stored table; rows without a key count as versions of one key.

    The repeated keys are looked up right away.  If there are too many to send around, all rows
    are settled in one shuffle.
    """
    found = Observation()
    repeated = settle(df.groupBy(F.col(spec.key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
                      .where("_rows > 1").select("_key").observe(found, F.count(F.lit(1)).alias("keys")),
                      "repeated_keys")
    if not found.get["keys"]:
        return df
    if found.get["keys"] > FEW_KEYS:
        return current_rows(df, spec.key)
    repeated, same_key = F.broadcast(repeated), F.col(spec.key).eqNullSafe(F.col("_key"))
    return df.join(repeated, same_key, "left_anti").unionByName(
        current_rows(df.join(repeated, same_key, "left_semi"), spec.key))


def current_customers(df: DataFrame) -> DataFrame:
    return current(df, CUSTOMERS)


def current_products(df: DataFrame) -> DataFrame:
    return current(df, PRODUCTS)


def current_orders(df: DataFrame) -> DataFrame:
    return current(df, ORDERS)
