"""Merging incoming feed batches into the base tables.

Batches apply in ascending ``batch_id``.  A batch that breaks any constraint
is rejected whole.  Customers and products are upserted (the newest line of a
key overwrites every data column; stored keys keep their audit times, new keys
get ``as_of``).  Orders are insert-only: a stored order id, or one already
taken by an earlier line, is skipped.

Rules that depend only on a line are evaluated for every batch in one
distributed pass.  The only rule whose outcome depends on earlier batches is
the customers' unique email: whether batch *k* leaves an email with two
customers depends on which earlier batches were accepted.  That rule is
settled in order, batches that cannot affect each other together, and only over the rows that can matter -- the feed's
own lines plus stored customers sharing a key or an email with them -- so the
sequential part grows with the feed, not with the customer table.  The big
table is then merged once.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import as_of_literal
from tillroll.operators.current import current
from tillroll.operators.feeds import (
    CUSTOMER_FEED,
    ORDER_FEED,
    PRODUCT_FEED,
    FeedRules,
    conform,
    distinct_lines,
    known_keys,
    row_violations,
)
from tillroll.schemas import CUSTOMERS, ORDERS, PRODUCTS, TableSpec
from tillroll.session import shared_folder


# Waves of batches settled between two checkpoints of the email state.
CHECKPOINT_EVERY = 8


@dataclass
class LoadResult:
    """A merged table (or the rows to append) plus what is needed to report the load.

    ``added`` is filled while the merged table is written: the branch of the
    merge that carries new keys counts them as they pass, so the figures need
    no second pass over the table.  The count sits in the writing stage, whose
    metrics Spark takes from one successful attempt per task, so a task rerun
    after a lost executor does not count twice.
    """
    table: DataFrame
    added: Observation
    rows_processed: DataFrame       # one row: rows_processed
    rejected: DataFrame             # batch_id of every rejected batch
    append: bool = False            # ``table`` holds only new rows, to add to the stored ones

    def stats(self, table_name: str, written: DataFrame) -> DataFrame:
        """Load figures, given the merged table as written."""
        added = int(self.added.get["added"])
        after = written.agg(F.count(F.lit(1)).alias("rows_after"))
        rejected = self.rejected.agg(F.count(F.lit(1)).alias("batches_rejected"))
        return (after.crossJoin(self.rows_processed).crossJoin(rejected)
                .select(F.lit(table_name).alias("table_name"),
                        (F.col("rows_after") - F.lit(added)).alias("rows_before"), "rows_processed",
                        "rows_after", F.lit(added).cast("bigint").alias("rows_added"), "batches_rejected"))


def _typed_lines(feed: DataFrame, rules: FeedRules) -> DataFrame:
    typed = conform(distinct_lines(feed), rules)
    return typed.withColumn("_violations", row_violations(typed, rules))


def _bad_batches(lines: DataFrame, bad: F.Column) -> DataFrame:
    return lines.filter(bad).select("batch_id").distinct()


def _undecided(lines: DataFrame, decided: DataFrame | None) -> DataFrame:
    """Lines of the batches that no earlier run accepted or rejected."""
    return lines if decided is None else lines.join(decided, "batch_id", "left_anti")


def _all_rejected(lines: DataFrame, rejected: DataFrame, decided: DataFrame | None) -> DataFrame:
    """Batches rejected now plus those of ``lines`` that an earlier run rejected."""
    if decided is None:
        return rejected
    return rejected.unionByName(
        lines.select("batch_id").join(decided.where("rejected"), "batch_id", "left_semi").distinct())


def _latest_line(lines: DataFrame, key: str) -> DataFrame:
    """Per key, the line of the highest (batch_id, line_no)."""
    order = Window.partitionBy(key).orderBy(F.desc("batch_id"), F.desc("line_no"))
    return lines.withColumn("_pick", F.row_number().over(order)).filter("_pick = 1").drop("_pick")


def _upsert(base: DataFrame, winners: DataFrame, spec: TableSpec, as_of: datetime | None,
            added: Observation) -> DataFrame:
    """Winners overwrite every data column; stored keys keep their audit times,
    new keys get ``as_of`` for both.  New keys are counted into ``added``."""
    now = as_of_literal(as_of)
    key = spec.key
    times = base.select(key, F.col("created_at").alias("_c"), F.col("updated_at").alias("_u"))
    updated = (winners.select(*spec.data_columns)
               .join(times, key, "left")
               .observe(added, F.count_if(F.col("_c").isNull()).alias("added"))
               .withColumn("created_at", F.coalesce("_c", now))
               .withColumn("updated_at", F.coalesce("_u", now))
               .select(*spec.columns))
    untouched = base.join(winners.select(key), key, "left_anti").select(*spec.columns)
    return untouched.unionByName(updated)


def _contested_batches(base: DataFrame, lines: DataFrame) -> list[int]:
    """Batches whose acceptance can depend on the unique-email rule.

    An email of a feed line is contested when two or more customer ids hold it
    across the stored rows and the feed lines (stored emails that no line uses
    cannot cause a conflict and are never grouped).  Only a batch with a line that uses a
    contested email, or that touches an id holding one, can meet a conflict
    or change who holds a contested email; every other batch passes the rule
    in any order.  The list returned is of batch ids only.
    """
    line_pairs = lines.select("customer_id", "email").filter(F.col("email").isNotNull())
    stored_pairs = base.select("customer_id", "email").join(line_pairs.select("email").distinct(), "email",
                                                           "left_semi")
    pairs = stored_pairs.unionByName(line_pairs).distinct()
    contested = (pairs.groupBy("email").agg(F.count(F.lit(1)).alias("_ids"))
                 .filter(F.col("_ids") > 1).select("email"))
    holders = pairs.join(contested, "email", "left_semi").select("customer_id").distinct()
    batches = (lines.join(contested, "email", "left_semi").select("batch_id")
               .unionByName(lines.join(holders, "customer_id", "left_semi").select("batch_id")).distinct())
    return [r.batch_id for r in batches.orderBy("batch_id").collect()]


def _waves(lines: DataFrame, state: DataFrame) -> list[list[int]]:
    """Batches in an order that settles the unique-email rule, those that cannot affect each other together.

    A batch waits for the earlier ones that touch one of its customers, or an email
    that its lines or its customers hold.  Only pairs of batch ids reach the driver:
    for each customer and email, a batch and the one just before it.
    """
    held = state.unionByName(lines.select("customer_id", "email")).where(F.col("email").isNotNull()).distinct()
    emails = (lines.select("batch_id", "email").where(F.col("email").isNotNull())
              .unionByName(lines.select("batch_id", "customer_id").join(held, "customer_id").select("batch_id", "email")))
    nothing = F.lit(None)
    touched = (emails.select("batch_id", "email", nothing.cast("long").alias("customer_id"))
               .unionByName(lines.select("batch_id", nothing.cast("string").alias("email"), "customer_id")).distinct())
    earlier = F.lag("batch_id").over(Window.partitionBy("email", "customer_id").orderBy("batch_id"))
    pairs = touched.select("batch_id", earlier.alias("earlier")).distinct().orderBy("batch_id").collect()
    wave: dict[int, int] = {}
    for batch, before in pairs:
        wave[batch] = max(wave.get(batch, 0), 0 if before is None else wave[before] + 1)
    return [[b for b, own in wave.items() if own == n] for n in range(max(wave.values(), default=-1) + 1)]


def _email_rejections(base: DataFrame, candidates: DataFrame) -> list[int]:
    """Batches whose lines leave an email with another customer id afterwards.

    ``candidates`` are lines of batches that pass every line rule.  Only the
    contested batches are replayed, wave by wave (see :func:`_waves`); the state tracked is (customer_id,
    email) of the customers their lines touch or whose email they use, and it
    is checkpointed every few waves so the plan does not grow with their number.
    """
    lines = candidates.select("batch_id", "line_no", "customer_id", "email")
    batch_ids = _contested_batches(base, lines)
    if not batch_ids:
        return []
    lines = lines.join(F.broadcast(lines.sparkSession.createDataFrame([(b,) for b in batch_ids], "batch_id int")),
                       "batch_id", "left_semi").checkpoint()
    emails = lines.select("email").filter(F.col("email").isNotNull()).distinct()
    ids = lines.select("customer_id").distinct()
    state = (base.select("customer_id", "email").join(ids, "customer_id", "left_semi")
             .unionByName(base.select("customer_id", "email").join(emails, "email", "left_semi"))
             .distinct())

    def applied(winners: DataFrame) -> DataFrame:
        return (state.join(winners.select("customer_id"), "customer_id", "left_anti")
                .unionByName(winners.select("customer_id", "email")))

    rejected = []
    for step, wave in enumerate(_waves(lines, state), start=1):
        wave_lines = lines.filter(F.col("batch_id").isin(wave))
        winners = _latest_line(wave_lines, "customer_id")
        holders = (applied(winners).filter(F.col("email").isNotNull()).groupBy("email")
                   .agg(F.min("customer_id").alias("_lo"), F.max("customer_id").alias("_hi")))
        clash = (wave_lines.filter(F.col("email").isNotNull())
                 .join(holders, "email", "inner")
                 .filter((F.col("_lo") != F.col("customer_id")) | (F.col("_hi") != F.col("customer_id"))))
        refused = [r.batch_id for r in clash.select("batch_id").distinct().collect()]
        if len(refused) < len(wave):
            state = applied(winners.filter(~F.col("batch_id").isin(refused)))
            state = state.checkpoint() if step % CHECKPOINT_EVERY == 0 else state
        rejected += refused
    return rejected


def load_customers(stored: DataFrame, feed: DataFrame, as_of: datetime | None = None,
                   decided: DataFrame | None = None) -> LoadResult:
    """Merge customer batches: reject a batch with any bad line or one that
    leaves an email with two customers; upsert the newest line per id.

    Batches in ``decided`` (batch_id, rejected) keep that decision; so it is in
    the other loads.
    """
    spark = stored.sparkSession
    shared_folder(spark)            # the email state is checkpointed there
    base = current(stored, CUSTOMERS)
    lines = _typed_lines(feed, CUSTOMER_FEED)
    undecided = _undecided(lines, decided)
    bad_local = _bad_batches(undecided, F.size("_violations") > 0)
    candidates = undecided.join(bad_local, "batch_id", "left_anti")
    email_rejected = _email_rejections(base, candidates)
    rejected = _all_rejected(lines, bad_local.unionByName(
        spark.createDataFrame([(b,) for b in email_rejected], "batch_id int")).distinct(), decided)
    accepted = lines.join(rejected, "batch_id", "left_anti")
    added = Observation("customers_added")
    merged = _upsert(base, _latest_line(accepted, "customer_id"), CUSTOMERS, as_of, added)
    return LoadResult(merged, added, feed.agg(F.count(F.lit(1)).alias("rows_processed")), rejected)


def load_products(stored: DataFrame, feed: DataFrame, as_of: datetime | None = None,
                  decided: DataFrame | None = None) -> LoadResult:
    """Merge product batches: reject a batch with any bad line; upsert the
    newest line per id."""
    base = current(stored, PRODUCTS)
    lines = _typed_lines(feed, PRODUCT_FEED)
    rejected = _all_rejected(lines, _bad_batches(_undecided(lines, decided), F.size("_violations") > 0), decided)
    accepted = lines.join(rejected, "batch_id", "left_anti")
    added = Observation("products_added")
    merged = _upsert(base, _latest_line(accepted, "product_id"), PRODUCTS, as_of, added)
    return LoadResult(merged, added, feed.agg(F.count(F.lit(1)).alias("rows_processed")), rejected)


def typed_order_lines(feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order lines, typed, with their line rules and reference checks."""
    lines = _typed_lines(feed, ORDER_FEED)
    return (lines
            .join(known_keys(lines, customers, "customer_id", "_has_customer"), "customer_id", "left")
            .join(known_keys(lines, products, "product_id", "_has_product"), "product_id", "left")
            .withColumn("_bad", (F.size("_violations") > 0)
                        | (F.col("customer_id").isNotNull() & ~F.coalesce("_has_customer", F.lit(False)))
                        | (F.col("product_id").isNotNull() & ~F.coalesce("_has_product", F.lit(False)))))


def new_orders(lines: DataFrame, base: DataFrame, as_of: datetime | None = None,
               decided: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(inserted rows, rejected batches) for typed order lines against the
    current orders: the first accepted line of each unseen order id wins."""
    rejected = _all_rejected(lines, _bad_batches(_undecided(lines, decided), F.col("_bad")), decided)
    accepted = lines.join(rejected, "batch_id", "left_anti").join(base.select("order_id"), "order_id", "left_anti")
    first = Window.partitionBy("order_id").orderBy("batch_id", "line_no")
    now = as_of_literal(as_of)
    inserted = (accepted.withColumn("_pick", F.row_number().over(first)).filter("_pick = 1")
                .withColumn("created_at", now).withColumn("updated_at", now)
                .select(*ORDERS.columns))
    return inserted, rejected


def load_orders(base: DataFrame, feed: DataFrame, customers: DataFrame, products: DataFrame,
                as_of: datetime | None = None, decided: DataFrame | None = None) -> LoadResult:
    """Orders to append to ``base``, the current orders: reject a batch with any bad line or
    unknown customer or product; take unseen order ids only.  Stored rows never change, so
    only their ids are read."""
    inserted, rejected = new_orders(typed_order_lines(feed, customers, products), base, as_of, decided)
    added = Observation("orders_added")
    return LoadResult(inserted.observe(added, F.count(F.lit(1)).alias("added")), added,
                      feed.agg(F.count(F.lit(1)).alias("rows_processed")), rejected, append=True)
