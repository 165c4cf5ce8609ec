"""Quality checks, issue scores, anomaly detectors and profiles as named queries."""

from __future__ import annotations

from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import anomalies, profile, quality
from tillroll.operators.custom_checks import SHOP_CHECKS, CustomCheck, run_check
from tillroll.plans.common import Shop, evaluated
from tillroll.schemas import BASE_TABLES, CUSTOMERS, NOT_NULL_COLUMNS, SUMMARY_TABLES
from tillroll.session import run_folder
from tillroll.sources.files import save_json, settle
from tillroll.sources.tables import read_base

# --- rule checks -------------------------------------------------------------------------


def run_custom_checks(spark: SparkSession, data_dir: str, checks: list[CustomCheck] | None = None) -> DataFrame:
    """Run the caller's own checks, each a query over ``customers``, ``products`` and ``orders`` as stored.

    The three names exist only in a session of their own, so they hide no view of the caller.
    """
    session = spark.newSession()
    found = Shop(session, data_dir).tables_as_found()
    for name in ("customers", "products", "orders"):
        table = getattr(found, name)
        if table is not None:
            table.createOrReplaceTempView(name)
    rows = [run_check(session, check) for check in (SHOP_CHECKS if checks is None else checks)]
    return spark.createDataFrame(
        rows, "check_name string, severity string, status string, expected string, actual string")


def run_checks(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
               out_dir: str | None = None) -> DataFrame:
    """The twenty quality rules over the stored tables, saved as JSON with a run stamp."""
    shop = Shop(spark, data_dir, as_of)
    checks = evaluated(quality.run_checks(shop.tables_as_found(), as_of=as_of))
    save_json(checks, out_dir or run_folder(spark, "quality_checks"), "checks")
    return checks.select("rule_id", "check_name", "severity", "status", "expected", "actual")


def _rules(spark: SparkSession, data_dir: str, first: int, last: int, as_of: datetime | None) -> DataFrame:
    shop = Shop(spark, data_dir, as_of)
    rules = [r for r in quality.rule_suite(as_of) if first <= r.rule_id <= last]
    return quality.run_checks(shop.tables_as_found(), rules=rules, as_of=as_of)


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules 1-6: NULLs in the six required fields."""
    return _rules(spark, data_dir, 1, 6, None).select("rule_id", "actual", "status")


def check_validity(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Rules 7-12: out-of-range ages, prices, totals, quantities, bad emails, future dates."""
    return _rules(spark, data_dir, 7, 12, as_of).select("rule_id", "actual", "status")


def check_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules 13-16: orphan orders, totals off list price, buyers against summary rows."""
    return _rules(spark, data_dir, 13, 16, None).select("rule_id", "severity", "actual", "status")


def check_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules 17-20: surplus rows per key and per customer email."""
    return _rules(spark, data_dir, 17, 20, None).select("rule_id", "actual", "status")


def pass_rate_grade(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Totals, pass rate and letter grade over the twenty rule results."""
    shop = Shop(spark, data_dir, as_of)
    return quality.pass_rate_grade(quality.run_checks(shop.tables_as_found(), as_of=as_of))


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen rules in four groups; see :func:`enforce_gate` to stop a run."""
    shop = Shop(spark, data_dir)
    return quality.validation_gate(shop.stored_tables())


def enforce_gate(gate: DataFrame) -> None:
    """Raise when any group of the validation gate failed."""
    failed = [r.group_name for r in gate.filter(~F.col("passed")).select("group_name").collect()]
    if failed:
        raise RuntimeError(f"validation failed: {', '.join(sorted(failed))}")


def dimension_scores(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Completeness, validity, consistency and uniqueness scores with an overall grade."""
    shop = Shop(spark, data_dir, as_of)
    rules = [r for r in quality.rule_suite(as_of) if r.rule_id <= 15]
    return quality.dimension_scores(quality.run_checks(shop.tables_as_found(), rules=rules, as_of=as_of))


def null_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """One issue per watched column holding NULLs, with count, share and severity."""
    return quality.null_issues(Shop(spark, data_dir).stored_tables())


def duplicate_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """One issue per base table whose key values repeat."""
    return quality.duplicate_issues(Shop(spark, data_dir).stored_tables())


def value_issues(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Negative totals, non-positive prices and quantities, and future dates as issues."""
    return quality.value_issues(Shop(spark, data_dir, as_of).stored_tables(), as_of)


def issue_score(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """One hundred minus five per critical and two per warning issue, graded."""
    return quality.issue_score(quality.issue_figures(Shop(spark, data_dir, as_of).stored_tables(), as_of))


def quality_scorecard(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """The quality report's numbers, saved with a run stamp."""
    shop = Shop(spark, data_dir, as_of)
    card = evaluated(quality.quality_scorecard(shop.stored_tables(), anomalies.high_value_orders(shop.orders),
                                               as_of))
    save_json(card, out_dir or run_folder(spark, "quality_report"), "scorecard")
    return card


def quality_trend(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Day by day, the share of stored rows without a fault per table, saved with a run stamp."""
    trend = evaluated(quality.quality_trend(Shop(spark, data_dir, as_of).stored_tables(), as_of))  # a row per day
    save_json(trend, out_dir or run_folder(spark, "quality_trend"), "trend")
    return trend


def _preflight_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame | None]:
    tables: dict[str, DataFrame | None] = {}
    for spec in BASE_TABLES:
        try:
            tables[spec.stored] = spark.read.parquet(f"{data_dir.rstrip('/')}/{spec.stored}.parquet")
        except PySparkException:
            tables[spec.stored] = None
    return tables


PREFLIGHT_COLUMNS = {CUSTOMERS.stored: ("customer_id", "first_name", "last_name", "email", "age")}


def input_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required tables and customer columns exist; rows and repeated ids counted."""
    return quality.input_preflight(spark, _preflight_inputs(spark, data_dir), PREFLIGHT_COLUMNS)


def daily_quality_check(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Scheduled quality run: preflight, then completeness, validity and
    consistency rules, then dimension scores.  A failed preflight stops the run
    and returns no rows; scores are saved with a run stamp."""
    out_dir = out_dir or run_folder(spark, "daily_quality")
    pre = input_preflight(spark, data_dir).first()
    schema = "dimension string, violations bigint, score decimal(6,2), grade string"
    if pre.status != "PASS":
        return spark.createDataFrame([], schema)
    shop = Shop(spark, data_dir, as_of)
    rules = [r for r in quality.rule_suite(as_of) if r.rule_id <= 16]
    checks = evaluated(quality.run_checks(shop.tables_as_found(), rules=rules, as_of=as_of))
    save_json(checks, out_dir, "checks")
    scores = evaluated(quality.dimension_scores(checks.filter(F.col("rule_id") <= 15)))
    save_json(scores, out_dir, "scores")
    return scores


# --- anomalies -----------------------------------------------------------------------------


def order_amount_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Delivered orders whose amount is a z-score outlier on either side."""
    return anomalies.order_amount_anomalies(Shop(spark, data_dir).orders, threshold)


def quantity_anomalies(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Delivered orders with more than ``limit`` units, with the product name."""
    shop = Shop(spark, data_dir)
    return anomalies.quantity_anomalies(shop.orders, shop.products, limit)


def customer_spend_anomalies(spark: SparkSession, data_dir: str, threshold: float = 2.5) -> DataFrame:
    """Customers whose Delivered spend is a z-score outlier, non-buyers counted."""
    return anomalies.customer_spend_anomalies(Shop(spark, data_dir).customer_summary(), threshold)


def daily_sales_anomalies(spark: SparkSession, data_dir: str, threshold: float = 2.0) -> DataFrame:
    """Days whose Delivered revenue is a z-score outlier, spikes and dips alike."""
    return anomalies.daily_sales_anomalies(Shop(spark, data_dir).daily_sales_summary(), threshold)


def high_value_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten orders of any status above mean plus three deviations, for review."""
    return anomalies.high_value_orders(Shop(spark, data_dir).orders)


def business_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of very large Delivered orders, very frequent buyers and zero-value orders."""
    shop = Shop(spark, data_dir)
    return anomalies.business_rule_violations(shop.orders, shop.customer_summary())


def anomaly_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All detectors with default settings; the findings are logged as JSON."""
    shop = Shop(spark, data_dir)
    summary = evaluated(anomalies.anomaly_summary(
        anomalies.order_amount_anomalies(shop.orders),
        anomalies.quantity_anomalies(shop.orders, shop.products),
        anomalies.customer_spend_anomalies(shop.customer_summary()),
        anomalies.daily_sales_anomalies(shop.daily_sales_summary()),
        anomalies.business_rule_violations(shop.orders, shop.customer_summary())))
    save_json(summary, out_dir or run_folder(spark, "anomalies"), "anomaly_summary")
    return summary


def zscore_outliers(spark: SparkSession, data_dir: str, table: str = "purchases", column: str = "unit_price",
                    threshold: float = 3.0) -> DataFrame:
    """Rows of any stored table whose ``column`` is a z-score outlier."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")
    return anomalies.zscore_outliers(df, column, threshold)


# --- profiles ------------------------------------------------------------------------------


def _each_base(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    parts = [fn(read_base(spark, data_dir, spec), spec) for spec in BASE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, nullability, distinct values and NULLs of every column of the base tables."""
    return profile.profile_tables([(spec.name, read_base(spark, data_dir, spec), NOT_NULL_COLUMNS[spec.name])
                                   for spec in BASE_TABLES])


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness share, minimum, maximum and mean of every numeric column."""
    return _each_base(spark, data_dir, lambda df, spec: profile.profile_numeric(df, spec.name))


def profile_top_values(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values of every text, date and time column."""
    return _each_base(spark, data_dir, lambda df, spec: profile.profile_top_values(df, spec.name, k))


def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and share of filled cells of each base table."""
    return _each_base(spark, data_dir, lambda df, spec: profile.profile_completeness(df, spec.name))


def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values per column, for tables too large to count exactly."""
    return _each_base(spark, data_dir, lambda df, spec: profile.approx_profile_distinct(df, spec.name))


def profile_all_tables(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Profile the three base tables and the four summaries in one run and save
    the profile as JSON; a table that cannot be read is left out.  The summaries are stored first,
    because their columns are profiled one by one."""
    shop = Shop(spark, data_dir, as_of)
    readers = {spec.name: (lambda spec=spec: read_base(spark, data_dir, spec)) for spec in BASE_TABLES}
    readers |= {name: (lambda name=name: settle(getattr(shop, name)(), name)) for name in SUMMARY_TABLES}
    out = None
    for name, read in readers.items():
        try:  # a damaged file only shows when it is read, so each table is profiled on its own
            part = evaluated(profile.profile_table(read(), name, NOT_NULL_COLUMNS.get(name)))
        except (PySparkException, Py4JJavaError):
            continue
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise RuntimeError(f"no table in {data_dir} could be read")
    save_json(out, out_dir or run_folder(spark, "profile"), "profile")
    return out

