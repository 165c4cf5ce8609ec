"""Quality rules, issue scores, anomaly detectors and profiles against reference SQL."""

from __future__ import annotations

from dataclasses import replace

import pytest

from comparing import compare_with_sql
from tillroll.operators.quality import rule_suite, run_checks
from tillroll.plans import quality
from tillroll.plans import quality_sql as sql
from tillroll.plans.common import Shop

CASES = [
    ("run_checks", sql.RUN_CHECKS_SQL, True),
    ("check_completeness", sql.CHECK_COMPLETENESS_SQL, False),
    ("check_validity", sql.CHECK_VALIDITY_SQL, False),
    ("check_consistency", sql.CHECK_CONSISTENCY_SQL, False),
    ("check_uniqueness", sql.CHECK_UNIQUENESS_SQL, False),
    ("pass_rate_grade", sql.PASS_RATE_GRADE_SQL, False),
    ("validation_gate", sql.VALIDATION_GATE_SQL, False),
    ("dimension_scores", sql.DIMENSION_SCORES_SQL, False),
    ("null_issues", sql.NULL_ISSUES_SQL, False),
    ("duplicate_issues", sql.DUPLICATE_ISSUES_SQL, False),
    ("value_issues", sql.VALUE_ISSUES_SQL, False),
    ("issue_score", sql.ISSUE_SCORE_SQL, False),
    ("quality_scorecard", sql.QUALITY_SCORECARD_SQL, False),
    ("input_preflight", sql.INPUT_PREFLIGHT_SQL, False),
    ("high_value_orders", sql.HIGH_VALUE_ORDERS_SQL, True),
    ("order_amount_anomalies", sql.ORDER_AMOUNT_ANOMALIES_SQL, False),
    ("quantity_anomalies", sql.QUANTITY_ANOMALIES_SQL, False),
    ("customer_spend_anomalies", sql.CUSTOMER_SPEND_ANOMALIES_SQL, False),
    ("daily_sales_anomalies", sql.DAILY_SALES_ANOMALIES_SQL, False),
    ("zscore_outliers", sql.ZSCORE_OUTLIERS_SQL, False),
    ("business_rule_violations", sql.BUSINESS_RULE_VIOLATIONS_SQL, False),
    ("profile_table", sql.PROFILE_TABLE_SQL, False),
    ("profile_numeric", sql.PROFILE_NUMERIC_SQL, False),
    ("profile_top_values", sql.PROFILE_TOP_VALUES_SQL, False),
    ("profile_completeness", sql.PROFILE_COMPLETENESS_SQL, False),
    ("profile_all_tables", sql.PROFILE_ALL_TABLES_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,query,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, query, ordered):
    data_dir = request.getfixturevalue(folder)
    compare_with_sql(getattr(quality, name)(spark, data_dir), data_dir, query, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_anomaly_summary(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    compare_with_sql(quality.anomaly_summary(spark, data_dir), data_dir, sql.ANOMALY_SUMMARY_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    approx = {(r.table_name, r.column_name): r for r in quality.approx_profile_distinct(spark, data_dir).collect()}
    exact = {(r.table_name, r.column_name): r for r in quality.profile_table(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    for key, row in exact.items():
        est = approx[key].approx_unique_values
        assert approx[key].null_count == row.null_count
        if row.unique_values == 0:
            assert est == 0
        else:
            assert abs(est - row.unique_values) <= 0.05 * row.unique_values, (key, est, row.unique_values)


def test_buyer_rule_counts_a_stored_summary(spark, odd):
    """With a summary of one row fewer than the customers have, the gap changes by one."""
    stored = Shop(spark, odd).stored_tables()
    rule = [r for r in rule_suite() if r.rule_id == 16]
    summary = stored.customers.select("customer_id").distinct()
    gaps = [run_checks(replace(stored, customer_summary=rows), rule).first().actual
            for rows in (None, summary, summary.limit(summary.count() - 1))]
    assert gaps[0] == gaps[1] and abs(gaps[1] - gaps[2]) == 1
