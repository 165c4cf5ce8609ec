"""CSV export and re-read, named views and parameterised SQL."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows
from tillroll.operators import feeds
from tillroll.operators.current import current_rows
from tillroll.plans import loading
from tillroll.schemas import CUSTOMERS, ORDER_FILE_COLUMNS, ORDERS
from tillroll.sources.catalog import register_views, sql_query
from tillroll.sources.files import _splittable_files, current_folders, read_csv, read_csv_export, write_csv
from tillroll.sources.tables import stored_customers, stored_orders


def test_csv_export_reads_back_exactly(spark, odd, tmp_path):
    out = str(tmp_path / "export")
    counts = {r.file_name: r.rows for r in loading.export_tables_csv(spark, odd, out).collect()}
    orders = current_rows(stored_orders(spark, odd), "order_id")
    assert counts["orders.csv"] == orders.count()
    lines = feeds.read_csv_batch(spark, current_folders(spark, out, "orders.csv")[0], feeds.ORDER_FEED)
    typed = lines.select(*[F.col(c).cast(orders.schema[c].dataType) for c in ORDER_FILE_COLUMNS])
    assert_same_rows(typed.collect(), orders.select(*ORDER_FILE_COLUMNS).collect())
    numbers = sorted(r.line_no for r in lines.select("line_no").collect())
    assert numbers == list(range(1, len(numbers) + 1))


def test_customer_csv_with_odd_text_round_trips(spark, odd, tmp_path):
    out = str(tmp_path / "export")
    loading.export_tables_csv(spark, odd, out)
    lines = feeds.read_csv_batch(spark, current_folders(spark, out, "customers.csv")[0], feeds.CUSTOMER_FEED)
    typed = feeds.conform(lines, feeds.CUSTOMER_FEED).select(*CUSTOMERS.data_columns)
    expected = current_rows(stored_customers(spark, odd), "customer_id").select(*CUSTOMERS.data_columns)
    assert_same_rows(typed.collect(), expected.collect())


def test_views_answer_parameterised_sql(spark, sf001):
    names = register_views(spark, sf001)
    assert "customer_rfm_segments" in names and "orders" in names
    got = sql_query(spark, "SELECT count(*) AS n FROM orders WHERE order_status = :status",
                    {"status": "Delivered"}).first().n
    assert got == spark.table("orders").filter("order_status = 'Delivered'").count()
    champions = sql_query(spark, "SELECT count(*) AS n FROM customer_rfm_segments WHERE rfm_segment = :s",
                          {"s": "Champions"}).first().n
    assert champions >= 0
    assert ORDERS.stored == "purchases"


def test_csv_binds_by_header_and_fills_defaults(spark, tmp_path):
    # product lines made up for this test; columns in a different order, no stock column
    path = tmp_path / "products.csv"
    path.write_text('price,product_id,product_name,category,supplier\n'
                    '"1,299.00",7,"Lamp, ""big""",Home ,"North\nYard"\n'
                    '12.50,8,Cup,Kitchen,\n')
    lines = feeds.read_csv_batch(spark, str(path), feeds.PRODUCT_FEED, batch_id=3)
    typed = {r.product_id: r for r in feeds.conform(lines, feeds.PRODUCT_FEED).collect()}
    assert typed[7].bad_columns == ["price"] and typed[7].price is None
    assert typed[7].product_name == 'Lamp, "big"' and typed[7].category == "Home " and typed[7].supplier == "North\nYard"
    assert typed[8].price == D("12.50") and typed[8].stock_quantity == 0 and typed[8].supplier is None
    assert sorted(r.line_no for r in lines.collect()) == [1, 2]


def test_csv_with_unknown_column_is_refused(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text("order_id,discount_applied\n1,5\n")
    with pytest.raises(ValueError):
        feeds.read_csv_batch(spark, str(path), feeds.ORDER_FEED)


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    from tillroll.sources.files import load_table, save_table

    root = str(tmp_path / "tables")
    good = spark.range(5).withColumnRenamed("id", "n")
    save_table(good, root, "summary")
    broken = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("made-up failure for the test")))
                                   .otherwise(F.col("id")).alias("n"))
    with pytest.raises(Exception):
        save_table(broken, root, "summary")
    assert sorted(r.n for r in load_table(spark, root, "summary").collect()) == [0, 1, 2, 3, 4]


def test_refresh_writes_four_tables_and_counts_them(spark, sf001, tmp_path):
    from tillroll.plans import reports
    from tillroll.sources.files import load_table

    out = str(tmp_path / "summaries")
    counts = {r.summary_name: r.rows_written for r in reports.refresh_summaries(spark, sf001, out).collect()}
    assert set(counts) == {"customer_summary", "product_summary", "daily_sales_summary", "monthly_sales_summary"}
    for name, rows in counts.items():
        assert load_table(spark, out, name).count() == rows
    again = {r.summary_name: r.rows_written for r in reports.refresh_summaries(spark, sf001, out).collect()}
    assert again == counts
    assert_same_rows(load_table(spark, out, "daily_sales_summary").collect(),
                     reports.daily_sales_summary(spark, sf001).collect())


def test_csv_keeps_empty_text_and_fractions(spark, tmp_path):
    rows = [("", None, "2024-01-02 03:04:05.25"), (None, "", "2024-01-02 03:04:05"), ('a"b,\n', " c ", None)]
    df = spark.createDataFrame(rows, "a string, b string, t string")
    write_csv(df.withColumn("t", F.col("t").cast("timestamp_ntz")), str(tmp_path), "odd.csv")
    assert {tuple(r) for r in read_csv_export(spark, str(tmp_path), "odd.csv").collect()} == set(rows)


def csv_rows(n: int) -> list[tuple]:
    return [(str(i), f'item "{i}", large', "" if i % 3 else None) for i in range(n)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_csv_is_read_by_several_tasks(spark, tmp_path, end):
    """Files without line breaks in cells are split; the others are still read whole, with equal rows."""
    def cells(row):
        return ",".join("" if c is None else '"' + c.replace('"', '""') + '"' for c in row)

    plain, broken = csv_rows(3000), [("x", "two\nlines", f"{i}") for i in range(3000)]
    for name, rows in (("plain", plain), ("broken", broken)):
        (tmp_path / f"{name}.csv").write_bytes(end.join(["a,b,c", *map(cells, rows), ""]).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        one = read_csv(spark, str(tmp_path / "plain.csv"))
        assert one.rdd.getNumPartitions() > 3
        assert [tuple(r) for r in one.collect()] == plain
        assert {tuple(r) for r in read_csv(spark, str(tmp_path)).collect()} == {*plain, *broken}
        assert read_csv(spark, str(tmp_path)).count() == 6000
        lone = read_csv(spark, str(tmp_path / "broken.csv"))
        assert [tuple(r) for r in lone.collect()] == broken
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("line", ['x"y,"z', '"open', "a\rb,c", "  ", '"a"b,"c"', "end\r"])
def test_lines_that_may_not_be_records_keep_a_file_whole(spark, tmp_path, line):
    """Odd lines made up for this test."""
    path = tmp_path / "odd.csv"
    path.write_bytes("\n".join(["a,b", *["1,2"] * 20, line, *["3,4"] * 20, ""]).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        assert _splittable_files(spark, str(path)) == []
        path.write_bytes("\n".join(["a,b", *["1,2"] * 20, '"a ""b"", c",', ""]).encode())
        assert len(_splittable_files(spark, str(path))) == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
