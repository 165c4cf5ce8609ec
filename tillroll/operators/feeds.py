"""Typing and constraint checks for raw feed batches.

A feed line arrives as text.  :func:`conform` casts each cell to the table's
type by column name, marking cells that do not parse; :func:`violations` lists
every table rule a line breaks, in a fixed rule order:

``parse:<col>``, ``not_null:<col>``, ``check:<col>``, ``length:<col>``, then
the key rules (``duplicate_key``, ``duplicate_email``, ``fk:<col>``).

A NULL value breaks no check, length or key rule, so a line without a readable
customer id shares its email with nobody.  Key rules need other lines
or tables; they are computed by grouping (per batch and key) and joining the
grouped result back, never by pairing lines with each other.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import PARSERS, parse_failed
from tillroll.schemas import CUSTOMERS, ORDERS, PRODUCTS, TableSpec


@dataclass(frozen=True)
class FeedRules:
    spec: TableSpec
    kinds: dict[str, str]                                  # typed (non-text) columns and their parser
    columns: tuple[str, ...]                               # data columns in feed order
    parse_order: tuple[str, ...]
    not_null: tuple[str, ...]
    checks: tuple[tuple[str, Callable[[Column], Column]], ...]
    length_order: tuple[str, ...]

    def typed_type(self, col: str) -> str:
        return self.spec.schema[col].dataType.simpleString()


CUSTOMER_FEED = FeedRules(
    spec=CUSTOMERS,
    kinds={"customer_id": "long", "registration_date": "date", "age": "int"},
    columns=tuple(CUSTOMERS.data_columns),
    parse_order=("customer_id", "age", "registration_date"),
    not_null=("customer_id", "first_name", "last_name", "email"),
    checks=(("age", lambda c: (c < 18) | (c > 120)),),
    length_order=("first_name", "last_name", "city", "state", "email", "phone", "pincode", "gender"),
)

PRODUCT_FEED = FeedRules(
    spec=PRODUCTS,
    kinds={"product_id": "long", "price": "decimal(10,2)", "cost": "decimal(10,2)", "stock_quantity": "int"},
    columns=tuple(PRODUCTS.data_columns),
    parse_order=("product_id", "price", "cost", "stock_quantity"),
    not_null=("product_id", "product_name", "category", "price"),
    checks=(("price", lambda c: c <= 0), ("cost", lambda c: c <= 0), ("stock_quantity", lambda c: c < 0)),
    length_order=("product_name", "category", "subcategory", "brand", "supplier"),
)

ORDER_FEED = FeedRules(
    spec=ORDERS,
    kinds={"order_id": "long", "customer_id": "long", "product_id": "long", "quantity": "int",
           "unit_price": "decimal(10,2)", "total_amount": "decimal(12,2)", "order_date": "timestamp"},
    columns=("order_id", "customer_id", "product_id", "quantity", "unit_price", "total_amount", "order_date",
             "payment_method", "order_status"),
    parse_order=("order_id", "customer_id", "product_id", "quantity", "unit_price", "total_amount", "order_date"),
    not_null=("order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price", "total_amount"),
    checks=(("quantity", lambda c: c <= 0), ("unit_price", lambda c: c <= 0), ("total_amount", lambda c: c <= 0)),
    length_order=("payment_method", "order_status"),
)

FEED_RULES = {"customers": CUSTOMER_FEED, "products": PRODUCT_FEED, "orders": ORDER_FEED}


def read_csv_batch(spark, path: str, rules: FeedRules, batch_id: int = 1) -> DataFrame:
    """A CSV file with a header as feed lines: every cell as text, columns bound
    by the header's names (their order in the file does not matter), an empty
    cell as NULL, plus ``batch_id`` and a 1-based ``line_no``.

    Line numbers follow the order in which Spark reads the file's splits
    (for one file, the file's own order) and are computed without moving the
    rows: each split's row index plus the row counts of the splits before it.
    """
    from tillroll.sources.files import read_csv
    raw = read_csv(spark, path)
    unknown = [c for c in raw.columns if c not in rules.columns]
    if unknown:
        raise ValueError(f"unknown columns in {path}: {unknown}")
    present = [c for c in rules.columns if c in raw.columns]
    # Row index inside each split plus the rows of all earlier splits.  The
    # offsets table has one row per split, so broadcasting it is bounded.
    ids = raw.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id"))
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    ordered = (ids.join(F.broadcast(offsets), "_part")
               .withColumn("line_no", (F.col("_offset") + F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33)
                                       + 1).cast("long")))
    return ordered.select(F.lit(batch_id).cast("int").alias("batch_id"), "line_no", *present)


def distinct_lines(feed: DataFrame) -> DataFrame:
    """A file line delivered twice (same batch and line number, every cell
    equal) counts once."""
    return feed.dropDuplicates(["batch_id", "line_no"])


def conform(feed: DataFrame, rules: FeedRules, keep: tuple[str, ...] = ("batch_id", "line_no")) -> DataFrame:
    """Cast feed text to the table's types by column name.

    Returns ``keep`` columns, the typed data columns in feed order and
    ``bad_columns``: names of present cells that did not parse, in parse order.
    Columns are bound by name, so the feed's own column order does not matter;
    a column absent from the feed gets the table's default (or NULL), and a
    column the table does not know is an error.
    """
    unknown = [c for c in feed.columns if c not in rules.columns and c not in keep
               and c not in ("batch_id", "line_no", "received_at")]
    if unknown:
        raise ValueError(f"unknown feed columns: {unknown}")
    typed = []
    failures = {}
    for col in rules.columns:
        # a column missing from the file takes the table's default, else NULL
        raw = F.col(col) if col in feed.columns else F.lit(rules.spec.defaults.get(col)).cast("string")
        if col in rules.kinds:
            value = PARSERS[rules.kinds[col]](raw)
            failures[col] = parse_failed(raw, value)
        else:
            value = raw
        typed.append(value.cast(rules.typed_type(col)).alias(col))
    bad = F.array_compact(F.array(*[F.when(failures[c], F.lit(c)) for c in rules.parse_order]))
    return feed.select(*keep, *typed, bad.alias("bad_columns"))


def _labels(prefix: str, tests: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(test, F.lit(f"{prefix}:{col}")) for col, test in tests]))


def row_violations(typed: DataFrame, rules: FeedRules) -> Column:
    """Rules a typed line breaks on its own: parse, not_null, check, length."""
    bad = F.col("bad_columns")
    parse = F.transform(bad, lambda c: F.concat(F.lit("parse:"), c))
    not_null = _labels("not_null", [(c, F.col(c).isNull() & ~F.array_contains(bad, c)) for c in rules.not_null])
    checks = _labels("check", [(c, test(F.col(c))) for c, test in rules.checks])
    lengths = _labels("length", [(c, F.length(F.col(c)) > rules.spec.lengths[c]) for c in rules.length_order])
    return F.concat(parse, not_null, checks, lengths)


def duplicate_key_flag(lines: DataFrame, key: str) -> DataFrame:
    """(batch_id, key, dup): a parsed key on more than one line of its batch."""
    return (lines.filter(F.col(key).isNotNull()).groupBy("batch_id", key)
            .agg((F.count(F.lit(1)) > 1).alias("_dup_key")))


def email_conflicts(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """(batch_id, line_no, _dup_email): the email is on another line of the
    batch with another customer id, or on a stored row of another customer.

    Per (batch, email) the job counts distinct ids; per stored email that some line uses it keeps the smallest and largest id.
    Lines join those grouped rows, so no line is paired with another line.
    """
    with_email = lines.filter(F.col("email").isNotNull() & F.col("customer_id").isNotNull())
    in_batch = with_email.groupBy("batch_id", "email").agg(F.countDistinct("customer_id").alias("_ids"))
    line_emails = with_email.select("email").distinct()
    held = (stored.select("customer_id", "email").join(line_emails, "email", "left_semi")
            .groupBy("email").agg(F.min("customer_id").alias("_lo"), F.max("customer_id").alias("_hi")))
    other_holder = (F.col("_lo") != F.col("customer_id")) | (F.col("_hi") != F.col("customer_id"))
    return (with_email.select("batch_id", "line_no", "email", "customer_id")
            .join(in_batch, ["batch_id", "email"], "left")
            .join(held, "email", "left")
            .select("batch_id", "line_no", ((F.col("_ids") > 1) | other_holder).alias("_dup_email")))


def known_keys(lines: DataFrame, parents: DataFrame, key: str, flag: str) -> DataFrame:
    """(key, flag): whether each parsed key of the lines exists among parents.

    Parents are first cut down to the keys the lines use, so the work grows
    with the feed, not with the parent table."""
    ids = lines.select(key).filter(F.col(key).isNotNull()).distinct()
    present = parents.select(key).join(ids, key, "left_semi").distinct().withColumn(flag, F.lit(True))
    return ids.join(present, key, "left").select(key, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def enforce_customer_constraints(feed: DataFrame, stored_customers: DataFrame) -> DataFrame:
    """Every incoming customer line that breaks a constraint, with its rules."""
    lines = distinct_lines(feed)
    typed = conform(lines.withColumn("_id_text", F.col("customer_id")), CUSTOMER_FEED,
                    keep=("batch_id", "line_no", "_id_text"))
    checked = (typed
               .join(duplicate_key_flag(typed, "customer_id"), ["batch_id", "customer_id"], "left")
               .join(email_conflicts(typed, stored_customers), ["batch_id", "line_no"], "left"))
    keys = _key_labels([("duplicate_key", F.col("_dup_key")), ("duplicate_email", F.col("_dup_email"))])
    return (checked.select("batch_id", "line_no", F.col("_id_text").alias("customer_id"),
                           F.concat(row_violations(checked, CUSTOMER_FEED), keys).alias("violations"))
            .filter(F.size("violations") > 0))


def _key_labels(tests: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(F.coalesce(t, F.lit(False)), F.lit(name)) for name, t in tests]))


def enforce_order_constraints(feed: DataFrame, stored_customers: DataFrame, stored_products: DataFrame) -> DataFrame:
    """Every incoming order line that breaks a constraint, with its rules."""
    lines = distinct_lines(feed)
    typed = conform(lines.withColumn("_id_text", F.col("order_id")), ORDER_FEED,
                    keep=("batch_id", "line_no", "_id_text"))
    checked = (typed
               .join(duplicate_key_flag(typed, "order_id"), ["batch_id", "order_id"], "left")
               .join(known_keys(typed, stored_customers, "customer_id", "_has_customer"), "customer_id", "left")
               .join(known_keys(typed, stored_products, "product_id", "_has_product"), "product_id", "left"))
    keys = _key_labels([("duplicate_key", F.col("_dup_key")),
                        ("fk:customer_id", F.col("customer_id").isNotNull() & ~F.col("_has_customer")),
                        ("fk:product_id", F.col("product_id").isNotNull() & ~F.col("_has_product"))])
    return (checked.select("batch_id", "line_no", F.col("_id_text").alias("order_id"),
                           F.concat(row_violations(checked, ORDER_FEED), keys).alias("violations"))
            .filter(F.size("violations") > 0))
