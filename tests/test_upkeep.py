"""Dashboard tables, repairs and checks that a user supplies."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.custom_checks import CustomCheck
from tillroll.plans import dashboard, loading, quality, reports
from tillroll.plans.common import Shop
from tillroll.schemas import CUSTOMERS, ORDERS, PRODUCTS
from tillroll.sources.files import current_folders, load_table, save_table

VIEWS = {"top_customers": "total_spent", "top_products": "total_revenue", "customer_rfm_segments": "monetary",
         "sales_trends_daily": "total_revenue", "monthly_performance": "total_revenue",
         "category_performance": "category_revenue", "payment_method_analysis": "total_revenue",
         "order_status_distribution": "revenue_impact"}


def test_dashboard_stores_the_views(spark, odd, tmp_path):
    out = str(tmp_path)
    report = {r.view_name: r for r in dashboard.refresh_dashboard(spark, odd, out).collect()}
    assert report.keys() == VIEWS.keys()
    for name, revenue in VIEWS.items():
        stored, direct = load_table(spark, out, name), getattr(reports, name)(spark, odd)
        assert stored.columns == direct.columns
        assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0
        total = direct.agg(F.count("*"), F.coalesce(F.sum(revenue), F.lit(0))).first()
        assert (report[name].row_count, report[name].revenue) == (total[0], Decimal(total[1]))


def test_stored_orders_are_read_in_part(spark, odd, tmp_path):
    loading.snapshot_current_tables(spark, odd, str(tmp_path))
    plan = Shop(spark, odd, current_dir=str(tmp_path)).daily_sales_summary()._jdf.queryExecution().toString()
    scan = plan[plan.index("== Physical Plan =="):]
    assert "EqualTo(order_status,Delivered)" in scan and "payment_method" not in scan


def test_repairs(spark, odd, tmp_path):
    issues = {(r.issue_type, r.column_name): r for r in loading.repair_tables(spark, odd, out_dir=str(tmp_path)).collect()}
    assert len(issues) == 14 and sum(r.count_before for r in issues.values()) > 0
    unrepaired = {("Null Values", c) for c in ("price", "customer_id", "total_amount")}
    assert all(r.count_after == 0 for issue, r in issues.items() if issue not in unrepaired)
    found = quality.null_issues(spark, odd).where("column_name = 'email'").first()
    assert issues["Null Values", "email"].count_before == found.null_count


@pytest.mark.parametrize("query,expected,status,actual", [
    ("SELECT 5.00", 5, "PASS", "5.00"),
    ("SELECT 'a'", "a", "PASS", "a"),
    ("SELECT NULL", None, "PASS", None),
    ("SELECT NULL", 0, "FAIL", None),
    ("SELECT 'none'", 0, "FAIL", "none"),
    ("SELECT 1 WHERE false", 1, "ERROR", None),
    ("SELECT no_such_column FROM orders", 0, "ERROR", None),
    ("SELECT raise_error('stop')", 0, "ERROR", None),
    ("SELEC 1", 0, "ERROR", None),
])
def test_own_checks(spark, smallest, query, expected, status, actual):
    row = quality.run_custom_checks(spark, smallest, [CustomCheck("own", query, expected)]).first()
    assert (row.severity, row.status, row.actual) == ("ERROR", status, actual)


def test_shop_checks(spark, smallest):
    rows = {r.check_name: r for r in quality.run_custom_checks(spark, smallest).collect()}
    stored = spark.read.parquet(f"{smallest}/merchandise.parquet")
    assert rows["negative_stock"].actual == str(stored.where("stock_quantity < 0").count())
    assert rows["first_order_day"].expected == "2024-01-01"
    assert rows["loyalty_points"].status == "ERROR"


def test_second_load_changes_nothing(spark, odd, tmp_path):
    found = loading.load_all_batches_rerun(spark, odd, out_dir=str(tmp_path)).collect()
    assert {r.table_name for r in found} == {"customers", "products", "orders"}
    for row in found:
        assert (row.rows_added, row.rows_changed) == (0, 0)
        assert row.rows_before == row.rows_after > 0


def test_rejected_batch_stays_rejected(spark, odd, tmp_path):
    out = str(tmp_path)
    feed = Shop(spark, odd).feed(PRODUCTS)
    loading.load_all(spark, odd, out)
    first = {r.batch_id: r.rejected for r in load_table(spark, out, "products_batches").collect()}
    assert any(first.values()) and not all(first.values())
    # the same batches with every price made valid
    incoming = {spec.name: Shop(spark, odd).feed(spec) for spec in (CUSTOMERS, ORDERS)}
    incoming["products"] = feed.withColumns({"price": F.lit("10.00"), "product_name": F.lit("Mended")})
    before = load_table(spark, out, "products").count()
    loading.load_all(spark, odd, out, incoming=incoming)
    assert {r.batch_id: r.rejected for r in load_table(spark, out, "products_batches").collect()} == first
    assert load_table(spark, out, "products").count() == before


def test_refresh_catches_up_with_loaded_orders(spark, sf001, tmp_path):
    out = str(tmp_path)
    rows = {r.check_name: r for r in dashboard.refresh_stale_summaries(spark, sf001, out).collect()}
    assert rows.keys() == {"daily_vs_orders", "customer_reconciliation", "product_revenue"}
    orders = load_table(spark, out, "orders").where("order_status = 'Delivered'")
    undated = orders.where("order_date is null").agg(F.sum("total_amount")).first()[0]
    assert rows["daily_vs_orders"].stale_difference != rows["daily_vs_orders"].fresh_difference == undated
    before = Shop(spark, sf001).customer_summary().agg(F.sum("total_orders")).first()[0]
    assert rows["customer_reconciliation"].stale_difference == abs(orders.count() - before)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_touched_rows_give_the_same_summaries(spark, request, folder, tmp_path):
    """Recomputing only what the load touched equals a full refresh of the loaded tables, also when run again."""
    data_dir, out, full = request.getfixturevalue(folder), str(tmp_path / "part"), str(tmp_path / "full")
    rows = {r.summary_name: r for r in dashboard.incremental_summary_refresh(spark, data_dir, out).collect()}
    reports.refresh_summaries(spark, data_dir, full, current_dir=out)
    for name, row in rows.items():
        mine, other = load_table(spark, out, name), load_table(spark, full, name)
        assert mine.exceptAll(other).isEmpty() and other.exceptAll(mine).isEmpty(), name
        assert row.rows_after == row.rows_before + row.rows_added == other.count()
    assert any(row.rows_changed for row in rows.values())
    if folder == "odd":
        assert {r.summary_name: r for r in dashboard.incremental_summary_refresh(spark, data_dir, out).collect()} == rows


def test_appending_leaves_earlier_parts_alone(spark, odd, tmp_path):
    out = str(tmp_path)
    first = loading.append_order_rows(spark, odd, out_dir=out)
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    assert loading.append_order_rows(spark, odd, out_dir=out).count() == first.count() == sum(
        spark.read.parquet(f"{odd}/{name}.parquet").count() for name in ("purchases", "purchase_feed"))
    assert {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")} == files


def test_loads_only_add_files_to_the_orders(spark, odd, tmp_path):
    out = str(tmp_path)
    feed = {spec.name: Shop(spark, odd).feed(spec) for spec in (CUSTOMERS, PRODUCTS, ORDERS)}
    last = feed["orders"].agg(F.max("batch_id")).first()[0]
    loading.load_all(spark, odd, out, incoming=feed | {"orders": feed["orders"].where(F.col("batch_id") < last)})
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "orders").rglob("*.parquet")}
    before = load_table(spark, out, "orders").count()
    stats = {r.table_name: r for r in loading.load_all(spark, odd, out).collect()}["orders"]
    now = {p: p.stat().st_mtime_ns for p in (tmp_path / "orders").rglob("*.parquet")}
    assert files.items() < now.items()
    assert (stats.rows_before, stats.rows_after) == (before, load_table(spark, out, "orders").count())
    assert load_table(spark, out, "orders").groupBy("order_id").count().where("count > 1").isEmpty()


def test_summaries_keep_no_table_in_memory(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(DataFrame, "persist", lambda *_: pytest.fail("whole tables in memory"))
    written = {r.summary_name: r.rows_written for r in reports.refresh_summaries(spark, sf001, str(tmp_path)).collect()}
    assert written["customer_summary"] == Shop(spark, sf001).customers.count()


def test_a_day_of_orders_has_one_file(spark, sf001, tmp_path):
    loading.incremental_daily_refresh(spark, sf001, out_dir=str(tmp_path))
    days = [d for d in tmp_path.glob("orders/v_*/order_day=*")]
    assert len(days) > 100 and all(len(list(d.glob("*.parquet"))) == 1 for d in days)


def test_runs_are_compared_by_what_they_wrote(spark, sf001, tmp_path):
    """Rows added to a table and rows of a table written anew."""
    out, orders = str(tmp_path), Shop(spark, sf001).orders.limit(50).localCheckpoint()
    save_table(orders, out, "orders")
    first = current_folders(spark, out, "orders")
    figures = ["rows_before", "rows_after", "rows_changed"]
    assert loading._compare_runs(spark, ORDERS, out, first).select(*figures).first() == (50, 50, 0)
    dearer = orders.limit(3).withColumn("quantity", F.lit(99))
    save_table(dearer.unionByName(orders.limit(1).withColumn("order_id", F.lit(-1).cast("long"))), out, "orders", append=True)
    found = loading._compare_runs(spark, ORDERS, out, first)
    assert found.select(*figures).first() == (50, 54, 3)
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    save_table(orders.withColumn("quantity", F.lit(99)), out, "orders")
    assert loading._compare_runs(spark, ORDERS, out, first).select(*figures).first() == (50, 50, 50)
