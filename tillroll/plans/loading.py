"""Loading, merging, cleaning and exporting the base tables as named queries.

Jobs that change a table write the new table as a new version under
``out_dir`` (by default a fresh run folder in the cluster's shared folder) and
return it; the stored input is never overwritten by the plan that reads it.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import clean, feeds, merge, quality, reconcile
from tillroll.operators.current import current_orders
from tillroll.operators.summaries import daily_sales_summary as daily_summary_of
from tillroll.operators.summaries import delivered
from tillroll.plans.common import Shop, evaluated
from tillroll.schemas import CUSTOMERS, ORDER_FILE_COLUMNS, ORDERS, PRODUCTS, TableSpec
from tillroll.session import run_folder, shared_folder
from tillroll.sources.files import (append_part, current_folders, load_parts, load_table, read_csv, save_json,
                                    save_table, write_csv)

# --- cleaning ------------------------------------------------------------------------------


def standardize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with trimmed names and lower-case emails where both names are present."""
    return clean.standardize_customers(Shop(spark, data_dir).stored_customers)


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with missing names and emails replaced by UNKNOWN."""
    return clean.fill_nulls(Shop(spark, data_dir).stored_customers)


def drop_duplicated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders without any order id that occurs more than once."""
    return clean.drop_duplicated_keys(Shop(spark, data_dir).stored_orders, "order_id")


def drop_invalid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders without negative totals or non-positive quantities."""
    return clean.drop_invalid_orders(Shop(spark, data_dir).stored_orders)


def repair_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with a price at or below zero set to 1000.00."""
    return clean.repair_prices(Shop(spark, data_dir).stored_products)


def clamp_future_dates(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Stored orders with order dates after ``as_of`` moved back to it."""
    return clean.clamp_future_dates(Shop(spark, data_dir).stored_orders, as_of)


def cascade_delete_customers(spark: SparkSession, data_dir: str, condition: str = "email IS NULL",
                             out_dir: str | None = None) -> DataFrame:
    """Delete customers meeting ``condition`` and all their orders; both tables
    are written, and the remaining orders are returned."""
    shop = Shop(spark, data_dir)
    customers, orders = clean.cascade_delete(shop.stored_customers, shop.stored_orders, "customer_id", condition)
    out_dir = out_dir or run_folder(spark, "cascade_delete")
    save_table(customers, out_dir, CUSTOMERS.name)
    save_table(orders, out_dir, ORDERS.name)
    return load_table(spark, out_dir, ORDERS.name)


def truncate_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Empty the customer table and the order table that references it; the
    product table and the summaries are left alone."""
    shop = Shop(spark, data_dir)
    out_dir = out_dir or run_folder(spark, "truncate")
    save_table(clean.truncate(shop.stored_customers), out_dir, CUSTOMERS.name)
    save_table(clean.truncate(shop.stored_orders), out_dir, ORDERS.name)
    left = {CUSTOMERS.name: load_table(spark, out_dir, CUSTOMERS.name),
            ORDERS.name: load_table(spark, out_dir, ORDERS.name),
            PRODUCTS.name: shop.stored_products}
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name, df in left.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def repair_tables(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Fix every detected data issue, write the three repaired tables, and count
    each issue before and after."""
    out_dir = out_dir or run_folder(spark, "repaired")
    stored = Shop(spark, data_dir).stored_tables()
    customers = clean.drop_duplicated_keys(clean.fill_nulls(stored.customers), "customer_id")
    products = clean.repair_prices(clean.drop_duplicated_keys(
        clean.fill_nulls(stored.products, ("product_name",)), "product_id"))
    orders = clean.drop_invalid_orders(clean.clamp_future_dates(
        clean.drop_duplicated_keys(stored.orders, "order_id"), as_of))
    for spec, table in ((CUSTOMERS, customers), (PRODUCTS, products), (ORDERS, orders)):
        save_table(table, out_dir, spec.name)
    repaired = quality.Tables(*[load_table(spark, out_dir, spec.name) for spec in (CUSTOMERS, PRODUCTS, ORDERS)])
    before, after = quality.issue_counts(stored, as_of), quality.issue_counts(repaired, as_of)
    return spark.createDataFrame(
        [(*issue, count, after[issue]) for issue, count in before.items()],
        "issue_type string, table_name string, column_name string, count_before bigint, count_after bigint")


def conform_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order feed text cast to the order table's types, with unparsed cells named."""
    return feeds.conform(Shop(spark, data_dir).feed(ORDERS), feeds.ORDER_FEED)


def append_order_rows(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Append every typed order feed line to the stored orders as they are.

    The stored orders are written to ``out_dir`` once; the feed's lines then become
    a part of their own, so appending moves no stored row and can be repeated.
    """
    shop = Shop(spark, data_dir)
    typed = feeds.conform(shop.feed(ORDERS), feeds.ORDER_FEED).drop("batch_id", "line_no", "bad_columns")
    out_dir = out_dir or run_folder(spark, "append_orders")
    append_part(shop.stored_orders, out_dir, ORDERS.name, "stored")
    append_part(clean.append_rows(shop.stored_orders.limit(0), typed, as_of), out_dir, ORDERS.name, "feed")
    return load_parts(spark, out_dir, ORDERS.name, ORDERS.schema)


def enforce_customer_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer feed line that breaks a table rule, with the rules broken."""
    shop = Shop(spark, data_dir)
    return feeds.enforce_customer_constraints(shop.feed(CUSTOMERS), shop.stored_customers)


def enforce_order_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order feed line that breaks a table rule, with the rules broken."""
    shop = Shop(spark, data_dir)
    return feeds.enforce_order_constraints(shop.feed(ORDERS), shop.stored_customers, shop.stored_products)


# --- batch loads ---------------------------------------------------------------------------


def _write_load(spark: SparkSession, result: merge.LoadResult, name: str, out_dir: str) -> DataFrame:
    save_table(result.table, out_dir, name, append=result.append)
    written = load_table(spark, out_dir, name)
    save_json(result.stats(name, written), out_dir, f"{name}_load_stats")
    return written


def load_customer_batches(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Merge customer batches into the customer table and write it."""
    shared_folder(spark)
    shop = Shop(spark, data_dir)
    result = merge.load_customers(shop.stored_customers, shop.feed(CUSTOMERS), as_of)
    return _write_load(spark, result, CUSTOMERS.name, out_dir or run_folder(spark, "load_customers"))


def load_product_batches(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Merge product batches into the catalogue and write it."""
    shop = Shop(spark, data_dir)
    result = merge.load_products(shop.stored_products, shop.feed(PRODUCTS), as_of)
    return _write_load(spark, result, PRODUCTS.name, out_dir or run_folder(spark, "load_products"))


def load_order_batches(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Add order batches to the order table (unseen ids only); references are
    checked against the stored customers and products.

    The current orders are written to ``out_dir`` once.  Each load then adds files of its own.
    """
    shop = Shop(spark, data_dir)
    out_dir = out_dir or run_folder(spark, "load_orders")
    if load_table(spark, out_dir, ORDERS.name) is None:
        save_table(shop.orders, out_dir, ORDERS.name)
    result = merge.load_orders(load_table(spark, out_dir, ORDERS.name), shop.feed(ORDERS), shop.stored_customers,
                               shop.stored_products, as_of)
    return _write_load(spark, result, ORDERS.name, out_dir)


def _decisions(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """Which batches of a table earlier loads into ``out_dir`` rejected or accepted."""
    return load_table(spark, out_dir, f"{name}_batches")


def _save_decisions(result: merge.LoadResult, feed: DataFrame, out_dir: str, name: str) -> None:
    """Store what happened to each batch of ``feed``, beside earlier decisions."""
    spark = feed.sparkSession
    earlier = _decisions(spark, out_dir, name)
    batches = feed.select("batch_id").distinct()
    new = batches if earlier is None else batches.join(earlier, "batch_id", "left_anti")
    decided = (new.join(result.rejected.withColumn("rejected", F.lit(True)), "batch_id", "left")
               .select("batch_id", F.coalesce("rejected", F.lit(False)).alias("rejected")))
    save_table(decided if earlier is None else earlier.unionByName(decided), out_dir, f"{name}_batches")
    result.rejected = _decisions(spark, out_dir, name).where("rejected").join(batches, "batch_id", "left_semi")


def load_all(spark: SparkSession, data_dir: str, out_dir: str, as_of: datetime | None = None,
             customers: DataFrame | None = None, products: DataFrame | None = None,
             orders: DataFrame | None = None, incoming: dict[str, DataFrame] | None = None) -> DataFrame:
    """Customers, then products, then orders, each merged and written as its
    own step; orders are checked against the two merged tables.  Returns the
    load figures per table.

    ``customers``, ``products`` and ``orders`` default to what an earlier run left
    in ``out_dir``, else to the stored tables of ``data_dir``.  Whether a batch was
    rejected is stored before its table is written, and holds for later runs
    with the same ``out_dir``; so running the load again, also after it
    stopped midway, ends with the same tables.  ``incoming`` holds the feed lines per
    table name, by default the feeds of ``data_dir``.  Orders only ever gain rows, so each
    load appends its new ones and leaves the files of earlier orders alone.

    A table whose load fails keeps its rows, and the others still load; the
    error is raised once all have been tried.
    """
    shared_folder(spark)
    shop = Shop(spark, data_dir)
    stored = {CUSTOMERS.name: (customers, lambda: shop.stored_customers),
              PRODUCTS.name: (products, lambda: shop.stored_products),
              ORDERS.name: (orders, lambda: shop.stored_orders)}
    incoming = incoming or {spec.name: shop.feed(spec) for spec in (CUSTOMERS, PRODUCTS, ORDERS)}

    def table(name: str) -> DataFrame:
        given, read = stored[name]
        saved = load_table(spark, out_dir, name) if given is None else given
        return read() if saved is None else saved

    def growing_orders() -> DataFrame:
        if orders is not None or load_table(spark, out_dir, ORDERS.name) is None:
            save_table(current_orders(table(ORDERS.name)), out_dir, ORDERS.name)
        return load_table(spark, out_dir, ORDERS.name)

    loads = {
        CUSTOMERS.name: lambda *feed: merge.load_customers(table("customers"), *feed),
        PRODUCTS.name: lambda *feed: merge.load_products(table("products"), *feed),
        ORDERS.name: lambda feed, *rest: merge.load_orders(growing_orders(), feed, table("customers"),
                                                           table("products"), *rest),
    }
    stats, errors = [], {}
    for name, load in loads.items():
        try:
            result = load(incoming[name], as_of, _decisions(spark, out_dir, name))
            _save_decisions(result, incoming[name], out_dir, name)
            save_table(result.table, out_dir, name, append=result.append)
            stored[name] = (load_table(spark, out_dir, name), None)
            stats.append(result.stats(name, table(name)))
        except (PySparkException, Py4JJavaError) as error:
            errors[name] = error
    if stats:
        report = evaluated(reduce(DataFrame.unionByName, stats))
        save_json(report, out_dir, "load_stats")
    if errors:
        raise RuntimeError(f"not loaded: {', '.join(errors)}") from next(iter(errors.values()))
    save_json(reconcile.verify_load(*map(table, loads)), out_dir, "verify_load")
    return report


def load_all_batches(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """The whole load with counts per table."""
    return load_all(spark, data_dir, out_dir or run_folder(spark, "load_all"), as_of)


def _compare_runs(spark: SparkSession, spec: TableSpec, out_dir: str, earlier: list[str]) -> DataFrame:
    """One row: rows of a saved table before and after a run, and keys in both whose rows differ.

    ``earlier`` are the folders that held the table before.  Where the run kept them all and added
    others, their rows are the same by themselves and only those in the added folders can differ.
    """
    later = current_folders(spark, out_dir, spec.name)
    added = [folder for folder in later if folder not in earlier]
    grown = len(later) == len(earlier) + len(added)

    def rows(folders: list[str], run: str) -> DataFrame:
        return (spark.read.schema(spec.schema).parquet(*folders)
                .select(spec.key, F.struct(*spec.columns).alias(run)))

    old, new = rows(earlier, "old"), rows(added if grown and added else later, "new")
    changed = (old.join(new, spec.key).where(~F.col("old").eqNullSafe(F.col("new")))
               .agg(F.count(F.lit(1)).alias("rows_changed")))
    before, after = (spark.read.schema(spec.schema).parquet(*folders).agg(F.count(F.lit(1)).alias(name))
                     for folders, name in ((earlier, "rows_before"), (later, "rows_after")))
    return before.crossJoin(after).crossJoin(changed).select(F.lit(spec.name).alias("table_name"), "*")


def load_all_batches_rerun(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Run the whole load twice, the second time on the tables that the first one
    wrote, and count the rows that the second run added or changed."""
    out_dir = out_dir or run_folder(spark, "load_twice")
    load_all(spark, data_dir, out_dir, as_of)
    specs = (CUSTOMERS, PRODUCTS, ORDERS)
    first = {spec.name: current_folders(spark, out_dir, spec.name) for spec in specs}
    processed = load_all(spark, data_dir, out_dir, as_of).select("table_name", "rows_processed")
    found = [_compare_runs(spark, spec, out_dir, first[spec.name]) for spec in specs]
    return (reduce(DataFrame.unionByName, found).join(processed, "table_name")
            .select("table_name", "rows_before", "rows_processed", "rows_after",
                    (F.col("rows_after") - F.col("rows_before")).alias("rows_added"), "rows_changed"))


def load_csv_files(spark: SparkSession, data_dir: str, files_dir: str, as_of: datetime | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Load CSV files into the stored tables and report, per table and batch, the
    rows read, whether the batch was taken, and the rows it added.

    ``files_dir`` holds a folder each for customers, products and orders.  Their
    files have a header, which binds the columns, and name the batch and line of every
    row in ``batch_id`` and ``line_no``.  A batch with a bad line is rejected whole.
    """
    out_dir = out_dir or run_folder(spark, "load_csv")
    shop = Shop(spark, data_dir)
    stored = [(CUSTOMERS, shop.stored_customers), (PRODUCTS, shop.stored_products), (ORDERS, shop.stored_orders)]
    before, incoming = {}, {}
    for spec, table in stored:
        saved = load_table(spark, out_dir, spec.name)
        before[spec.name] = table if saved is None else saved
        cells = read_csv(spark, f"{files_dir.rstrip('/')}/{spec.name}")
        incoming[spec.name] = cells.select(F.col("batch_id").cast("int"), F.col("line_no").cast("bigint"),
                                           *feeds.FEED_RULES[spec.name].columns)
    load_all(spark, data_dir, out_dir, as_of, incoming=incoming)
    reports = []
    for spec, _ in stored:
        lines, decided = incoming[spec.name], _decisions(spark, out_dir, spec.name)
        accepted = lines.join(decided.where("not rejected"), "batch_id", "left_semi")
        added = (feeds.conform(accepted, feeds.FEED_RULES[spec.name])
                 .groupBy(spec.key).agg(F.min("batch_id").alias("batch_id"))
                 .join(before[spec.name].select(spec.key), spec.key, "left_anti")
                 .groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_added")))
        reports.append(lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_read"))
                       .join(decided, "batch_id").join(added, "batch_id", "left")
                       .select(F.lit(spec.name).alias("table_name"), "batch_id", "rows_read",
                               F.when(F.col("rejected"), "REJECTED").otherwise("LOADED").alias("status"),
                               F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added")))
    return reduce(DataFrame.unionByName, reports)


def snapshot_current_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current rows (latest version per key) of customers, products
    and orders once, as versioned tables, and report their row counts.

    Summaries and checks can then read the snapshot (``Shop(...,
    current_dir=out_dir)``) instead of deduplicating the stored tables again
    in every query.
    """
    shop = Shop(spark, data_dir)
    out_dir = out_dir or run_folder(spark, "current")
    counts = []
    for spec, df in ((CUSTOMERS, shop.customers), (PRODUCTS, shop.products), (ORDERS, shop.orders)):
        seen = Observation(spec.name)
        save_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), out_dir, spec.name)
        counts.append((spec.name, int(seen.get["rows"])))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts, orphan orders and revenue over the current tables."""
    shop = Shop(spark, data_dir)
    return reconcile.verify_load(shop.customers, shop.products, shop.orders)


ORDER_DAY = "order_day"


def incremental_daily_refresh(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Load the order batches, then bring the daily summary up to date by
    recomputing only the days the new orders touch.

    Stored and new orders are each written once, partitioned by order day, and the
    summary by sale day.  The orders of a day are brought together for that, so each day has few
    files.  The touched days
    (at most one per calendar day, so a short list) become a partition filter:
    Spark reads only those days' order files, and dynamic partition overwrite
    rewrites only those days of the summary.  Every other day keeps its rows.
    """
    shop = Shop(spark, data_dir, as_of)
    out_dir = out_dir or run_folder(spark, "incremental_daily")
    summary_path = f"{out_dir}/daily_sales_summary"
    before = daily_summary_of(shop.orders, as_of)
    stored_layout = T.StructType([f for f in before.schema.fields if f.name != "sale_date"]
                                 + [before.schema["sale_date"]])       # partition column last
    before.write.mode("errorifexists").partitionBy("sale_date").parquet(summary_path)
    with_day = F.to_date("order_date").alias(ORDER_DAY)
    dated = shop.orders.select("*", with_day)
    save_table(dated.hint("rebalance", F.col(ORDER_DAY)), out_dir, ORDERS.name, partition_by=[ORDER_DAY])
    held = load_table(spark, out_dir, ORDERS.name, schema=dated.schema)
    inserted, _ = merge.new_orders(merge.typed_order_lines(shop.feed(ORDERS), shop.stored_customers,
                                                           shop.stored_products), held, as_of)
    dated = inserted.select("*", with_day)
    save_table(dated.hint("rebalance", F.col(ORDER_DAY)), out_dir, "new_orders", partition_by=[ORDER_DAY])
    new = load_table(spark, out_dir, "new_orders", schema=dated.schema)
    days = [r[ORDER_DAY] for r in delivered(new).select(ORDER_DAY).distinct().collect()]
    if days:
        touched_orders = held.unionByName(new).filter(F.col(ORDER_DAY).isin(days)).drop(ORDER_DAY)
        recomputed = daily_summary_of(touched_orders, as_of)
        (recomputed.select(*[c for c in recomputed.columns if c != "sale_date"], "sale_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("sale_date").parquet(summary_path))
    return spark.read.schema(stored_layout).parquet(summary_path).select(
        "sale_date", "total_orders", "unique_customers", "total_revenue", "avg_order_value", "total_units",
        "last_updated")


def export_tables_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write current customers, products and orders as CSV files with a header
    and count the data rows written.  A new export replaces the earlier one
    for readers (see :func:`tillroll.sources.files.read_csv_export`)."""
    shop = Shop(spark, data_dir)
    out_dir = out_dir or run_folder(spark, "export_csv")
    files = {"customers.csv": shop.customers.select(*CUSTOMERS.data_columns),
             "products.csv": shop.products.select(*PRODUCTS.data_columns),
             "orders.csv": shop.orders.select(*ORDER_FILE_COLUMNS)}
    counts = []
    for name, df in files.items():
        seen = Observation(name)        # counts the rows as they are written
        write_csv(df.observe(seen, F.count(F.lit(1)).alias("rows")), out_dir, name)
        counts.append((name, int(seen.get["rows"])))
    return spark.createDataFrame(counts, "file_name string, rows bigint")
