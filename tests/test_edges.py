"""Boundary cases on a handful of rows built here."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tillroll.operators import feeds
from tillroll.plans import quality, reports
from tillroll.schemas import CUSTOMERS, ORDERS, PRODUCTS

AS_OF = datetime(2025, 6, 30, 12, 0, 0)
T0 = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("edge_shop")
    customers = [(i, f"First{i}", f"Last{i}", f"c{i}@shop.example", None, "Town", "State", "000001",
                  date(2024, 1, 1), 30, "Other", T0, T0) for i in range(1, 6)]
    products = [(10, "Lamp", "X", None, None, D("100.00"), D("75.00"), 5, None, T0, T0),
                (11, "Sofa", "X", None, None, D("250000.00"), None, 1, None, T0, T0),
                (12, "Cup", "Y", None, None, D("10.00"), D("7.00"), 9, None, T0, T0)]

    def order(oid, cid, pid, when, qty, price, total, pay, status):
        return (oid, cid, pid, when, qty, D(price), D(total), pay, status, T0, T0)

    orders = [order(1, 1, 11, datetime(2025, 5, 31), 2, "250000.00", "500000.00", "UPI", "Delivered"),
              order(2, 2, 10, datetime(2025, 5, 30, 23, 59, 59), 1, "100.00", "100.00", "UPI", "Delivered"),
              order(3, 2, 10, datetime(2025, 5, 30, 8), 1, "100.00", "100.01", "Credit Card", "Delivered"),
              order(4, 3, 10, datetime(2025, 4, 1), 1, "100.00", "99.00", "UPI", "Delivered"),
              order(5, 4, 10, datetime(2025, 1, 1, 10), 1, "100.00", "98.99", "UPI", "Delivered"),
              order(6, 5, 12, datetime(2025, 6, 30, 18), 1, "10.00", "10.00", "UPI", "Cancelled")]
    for spec, rows in ((CUSTOMERS, customers), (PRODUCTS, products), (ORDERS, orders)):
        spark.createDataFrame(rows, spec.schema).coalesce(1).write.parquet(str(folder / f"{spec.stored}.parquet"))
    return str(folder)


def by_key(df, key):
    return {getattr(r, key): r for r in df.collect()}


def test_recency_boundaries_and_non_buyer(spark, shop):
    rows = by_key(reports.customer_summary(spark, shop, AS_OF), "customer_id")
    assert [rows[i].days_since_last_order for i in range(1, 6)] == [30, 31, 90, 180, None]
    assert [rows[i].customer_status for i in range(1, 6)] == ["Active", "At Risk", "At Risk", "Churned", "Churned"]
    assert rows[5].total_orders == 0 and rows[5].total_spent == D("0.00") and rows[5].avg_order_value == 0.0
    assert rows[5].first_purchase_date is None


def test_spend_of_exactly_500000(spark, shop):
    tiers = by_key(reports.top_customers(spark, shop, AS_OF), "customer_id")
    assert tiers[1].customer_tier == "Premium"
    rfm = by_key(reports.customer_rfm_segments(spark, shop, AS_OF), "customer_id")
    assert rfm[1].rfm_segment == "Loyal VIPs"
    assert (rfm[5].rfm_segment, rfm[5].purchase_frequency) == ("Lost", "One-time")


def test_catalogue_margin(spark, shop):
    rows = by_key(reports.product_summary(spark, shop), "product_id")
    assert [rows[p].profit_margin_pct for p in (10, 11, 12)] == [D("25.00"), None, D("30.00")]


def test_half_cent_rounds_up(spark, shop):
    rows = by_key(reports.daily_sales_summary(spark, shop), "sale_date")
    assert rows[date(2025, 5, 30)].avg_order_value == D("100.01")


def test_month_gap_and_first_month(spark, shop):
    months = by_key(reports.monthly_sales_summary(spark, shop), "month")
    april = months[date(2025, 4, 1)]
    assert april.prev_month_revenue == D("98.99") and april.mom_growth_pct == D("0.01")
    perf = by_key(reports.monthly_performance(spark, shop), "month")
    assert perf[date(2025, 1, 1)].growth_status == "Significant Decline"


def test_weekday_and_weekend(spark, shop):
    days = by_key(reports.sales_trends_daily(spark, shop), "sale_date")
    assert days[date(2025, 5, 30)].day_type == "Weekday"
    assert days[date(2025, 5, 31)].day_type == "Weekend"


def test_unsold_category_sorts_first(spark, shop):
    rows = reports.category_performance(spark, shop).collect()
    assert rows[0].category == "Y" and rows[0].category_revenue is None and rows[0].product_count == 1


def test_shares_of_all_orders(spark, shop):
    shares = {r.payment_method: r.percentage_of_orders for r in reports.payment_method_analysis(spark, shop).collect()}
    assert shares == {"UPI": D("66.67"), "Credit Card": D("16.67")}


def test_rules_12_15_16_fire_once(spark, shop, tmp_path):
    checks = by_key(quality.run_checks(spark, shop, AS_OF, out_dir=str(tmp_path)), "rule_id")
    assert {r: checks[r].actual for r in (12, 15, 16)} == {12: 1, 15: 1, 16: 1}
    failing = sorted(r for r, row in checks.items() if row.status != "PASS")
    assert failing == [12, 15, 16]


def test_scores(spark, shop):
    grade = quality.pass_rate_grade(spark, shop, AS_OF).first()
    assert (grade.passed, grade.pass_rate, grade.grade) == (17, D("85.00"), "C (Acceptable)")
    overall = by_key(quality.dimension_scores(spark, shop, AS_OF), "dimension")["overall"]
    assert (overall.score, overall.grade) == (D("98.50"), "A (Very Good)")
    score = quality.issue_score(spark, shop, AS_OF).first()
    assert (score.quality_score, score.grade) == (98, "A+ (Excellent)")


def test_constant_column_has_no_outliers(spark, shop):
    assert quality.daily_sales_anomalies(spark, shop, threshold=0.0).count() >= 0
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 5.0)], "id int, x double")
    from tillroll.operators.anomalies import zscore_outliers
    assert zscore_outliers(df, "x", 0.0).count() == 0
    assert zscore_outliers(df.limit(1), "x", 0.0).count() == 0


def test_preflight_stops_the_quality_run(spark, tmp_path):
    folder = tmp_path / "broken_shop"
    customers = spark.createDataFrame([(1, "A", "B", "a@shop.example")],
                                      "customer_id bigint, first_name string, last_name string, email string")
    customers.write.parquet(str(folder / "shoppers.parquet"))
    spark.createDataFrame([], ORDERS.schema).write.parquet(str(folder / "purchases.parquet"))
    row = quality.input_preflight(spark, str(folder)).first()
    assert row.status == "FAIL" and row.missing == ["merchandise", "shoppers.age"]
    assert row.customers == 1 and row.products is None and row.duplicate_customer_ids == 0
    assert quality.daily_quality_check(spark, str(folder), out_dir=str(tmp_path / "out")).count() == 0


def test_gate_failure_stops_a_run(spark, shop):
    gate = quality.validation_gate(spark, shop)
    assert {r.group_name: r.passed for r in gate.collect()}["foreign_keys"] is True
    with pytest.raises(RuntimeError):
        quality.enforce_gate(gate.withColumn("passed", gate.group_name != "data_types"))


def test_lines_without_an_id_share_no_email(spark):
    """Customer lines made up for this test."""
    def line(no, customer_id, email):
        return (1, no, customer_id, "Ann", "Lee", email)

    feed = spark.createDataFrame(
        [line(1, None, "a@x.org"), line(2, "5", "a@x.org"), line(3, "x", "b@x.org"), line(4, "6", "c@x.org"),
         line(5, "7", "c@x.org"), line(6, "8", "held@x.org"), line(7, "9", "held@x.org"), line(8, None, "held@x.org")],
        "batch_id int, line_no bigint, customer_id string, first_name string, last_name string, email string")
    stored = spark.createDataFrame([(8, "held@x.org"), (None, "a@x.org")], "customer_id bigint, email string")
    found = {r.line_no: r.violations for r in feeds.enforce_customer_constraints(feed, stored).collect()}
    assert found == {1: ["not_null:customer_id"], 3: ["parse:customer_id"], 8: ["not_null:customer_id"],
                     **{n: ["duplicate_email"] for n in (4, 5, 6, 7)}}
