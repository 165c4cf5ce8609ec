"""Shapes of the physical plans: what must and must not appear at scale."""

from __future__ import annotations

import pytest

from tillroll.operators import current
from tillroll.operators.current import current_orders, current_rows
from tillroll.operators.quality import run_checks
from tillroll.plans import quality, reports
from tillroll.plans.common import Shop
from tillroll.sources.tables import stored_orders


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


HEADLINE = ["customer_summary", "product_summary", "daily_sales_summary", "monthly_sales_summary",
            "category_performance", "payment_method_analysis", "top_customers_all_orders"]


@pytest.mark.parametrize("name", HEADLINE)
def test_no_python_and_no_cartesian_product(spark, sf001, name):
    text = plan_text(getattr(reports, name)(spark, sf001))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "CartesianProduct" not in text
    # a nested-loop join may only attach a one-row total (a keyless aggregate)
    lines = text.split("\n")
    for i, line in enumerate(lines):
        at = line.find("BroadcastNestedLoopJoin")
        if at >= 0:
            built = next(j for j in range(i + 1, len(lines)) if lines[j][at + 3:].startswith("BroadcastExchange"))
            assert any("HashAggregate(keys=[]" in below for below in lines[built + 1:built + 4]), lines[built:built + 4]


def scans(df) -> list[str]:
    """The file scans of a query, with all their filters and columns."""
    physical = df._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
    return [line for line in physical.split("\n") if "FileScan parquet" in line]


def test_orders_with_one_version_are_read_in_part(spark, sf001):
    """All columns are only read for keys with several versions."""
    found = scans(reports.daily_sales_summary(spark, sf001))
    main = [scan for scan in found if "EqualTo(order_status,Delivered)" in scan]
    assert len(main) == 1 and "payment_method" not in main[0] and "updated_at" not in main[0]
    assert sum("payment_method" in scan for scan in found) == 1


def test_orders_with_one_version_are_not_shuffled(spark, sf001, monkeypatch):
    """Not even when no table counts as small; with very many repeated keys one shuffle settles all rows."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = current_orders(stored_orders(spark, sf001))
        text, rows = plan_text(found), sorted(found.collect(), key=str)
        monkeypatch.setattr(current, "FEW_KEYS", 0)
        settled = current_orders(stored_orders(spark, sf001))
        assert "SortMergeJoin" not in text and text.count("BroadcastHashJoin") == 2
        assert "Join" not in plan_text(settled) and sorted(settled.collect(), key=str) == rows
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_segments_read_the_orders_once(spark, sf001):
    """The stored buyers stand in for them afterwards."""
    found = scans(reports.learn_customer_segments(spark, sf001))
    assert found and not any("purchases.parquet" in scan for scan in found)


def test_profile_counts_each_column_on_its_own(spark, sf001):
    columns = [scan.split("ReadSchema: struct<")[1].split(">")[0] for scan in scans(quality.profile_table(spark, sf001))]
    assert len(columns) == 35 and len({c.split(":")[0] for c in columns}) > 25
    assert all(c.count(":") == 1 for c in columns)


def test_dedupe_limits_rows_before_the_shuffle(spark, sf001):
    text = plan_text(current_rows(stored_orders(spark, sf001), "order_id"))
    assert "WindowGroupLimit" in text


def test_pruned_columns_without_tie_break(spark, sf001):
    orders = current_rows(stored_orders(spark, sf001), "order_id", settle_ties=False)
    text = plan_text(orders.select("order_id", "total_amount"))
    assert "payment_method" not in text.split("ReadSchema")[1].split("\n")[0]


def test_rules_scan_each_table_in_one_aggregate(spark, sf001):
    checks = quality.check_validity(spark, sf001)
    scans = plan_text(checks).count("FileScan parquet")
    assert scans <= 3


def test_all_rules_take_three_scans_of_the_orders(spark, sf001):
    """One for the rows alone, one for both references, one for list prices."""
    found = scans(run_checks(Shop(spark, sf001).stored_tables()))
    assert sum("purchases.parquet" in scan for scan in found) == 3


def test_issues_take_two_scans_a_table(spark, sf001):
    """One for all faulty cells, one that reads the keys alone."""
    found = scans(quality.issue_score(spark, sf001))
    assert len(found) == 6
    assert sum("ReadSchema: struct<order_id:bigint>" in scan for scan in found) == 1


def test_top_values_keep_k_rows_per_task(spark, sf001):
    text = plan_text(quality.profile_top_values(spark, sf001))
    assert "WindowGroupLimit" in text
