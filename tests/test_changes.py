"""Jobs on tables that change, miss parts or are damaged, and jobs that run twice."""

from __future__ import annotations

import shutil
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.parsing import parse_decimal, parse_integer
from tillroll.operators.profile import profile_numeric
from tillroll.plans import jobs, loading, quality, reports
from tillroll.sources.files import load_table


@pytest.fixture
def shop(smallest, tmp_path) -> Path:
    """A copy of the smallest shop that a test may change."""
    folder = tmp_path / "shop"
    folder.mkdir()
    for name in ("shoppers", "merchandise", "purchases", "shopper_feed", "merchandise_feed", "purchase_feed"):
        shutil.copy(f"{smallest}/{name}.parquet", folder / f"{name}.parquet")
        (folder / f"{name}.parquet").chmod(0o644)
    return folder


def replace(df, path: Path) -> None:
    """Put a changed table in the place of a copied file."""
    df.toPandas().to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)


def test_reports_follow_the_tables(spark, shop):
    path = shop / "purchases.parquet"
    before = [f(spark, str(shop)).collect() for f in (quality.quality_scorecard, quality.anomaly_summary)]
    replace(spark.read.parquet(str(path)).limit(20), path)
    spark.catalog.refreshByPath(str(path))
    after = [f(spark, str(shop)).collect() for f in (quality.quality_scorecard, quality.anomaly_summary)]
    assert before[0] != after[0] and before[1] != after[1]


def test_missing_parts_are_errors_of_their_own_rules(spark, shop):
    path = shop / "shoppers.parquet"
    replace(spark.read.parquet(str(path)).drop("age"), path)
    (shop / "merchandise.parquet").unlink()
    status = {r.check_name: r for r in quality.run_checks(spark, str(shop)).collect()}
    errors = {name for name, r in status.items() if r.status == "ERROR"}
    assert any("age" in name for name in errors) and any("products" in name for name in errors)
    assert len(errors) < len(status) and all(status[name].actual is None for name in errors)
    assert status["orders.order_id unique"].status != "ERROR"


def test_damaged_table_counts_zero_and_is_not_profiled(spark, shop):
    (shop / "merchandise.parquet").write_bytes(b"damaged")
    counts = {r.table_name: r.row_count for r in reports.table_row_counts(spark, str(shop)).collect()}
    assert counts["products"] == 0 and counts["customers"] > 0 and counts["orders"] > 0
    profiled = {r.table_name for r in quality.profile_all_tables(spark, str(shop)).collect()}
    assert "products" not in profiled and {"customers", "orders"} <= profiled


def test_second_load_adds_nothing(spark, smallest, tmp_path):
    first, second = ({r.table_name: r for r in loading.load_all_batches(
        spark, smallest, out_dir=str(tmp_path / "out")).collect()} for _ in range(2))
    assert sum(r.rows_added for r in first.values()) > 0
    assert all(r.rows_added == 0 and r.rows_before == first[name].rows_after for name, r in second.items())


def test_weekly_run_succeeds_and_the_gate_can_stop_it(spark, smallest):
    rows = jobs.weekly_full_run(spark, smallest).collect()
    assert [r.status for r in rows] == ["SUCCESS"] * len(jobs.STAGES)
    stopped = {r.stage: r.status for r in jobs.weekly_full_run(spark, smallest, stop_on_violations=True).collect()}
    assert stopped["quality"].startswith("FAILED: validation failed") and stopped["report"] == "SKIPPED"


def test_mean_is_rounded_once(spark):
    values = spark.range(4_000_000).select(F.when(F.col("id") < 1_999_999, Decimal("0.01")).otherwise(Decimal("0.00"))
                                           .cast(T.DecimalType(10, 2)).alias("price"))
    assert profile_numeric(values, "t").first().mean_value == Decimal("0.00")


def test_numbers_with_a_line_break_do_not_parse(spark):
    row = spark.createDataFrame([("5\n",)], "t string").select(
        parse_integer(F.col("t")).alias("i"), parse_decimal(F.col("t"), T.DecimalType(10, 2)).alias("d")).first()
    assert row.i is None and row.d is None


def test_one_failed_load_leaves_the_others(spark, shop, tmp_path):
    (shop / "shopper_feed.parquet").write_bytes(b"not a parquet file")
    out = str(tmp_path / "out")
    with pytest.raises(RuntimeError, match="not loaded: customers$"):
        loading.load_all_batches(spark, str(shop), out_dir=out)
    assert load_table(spark, out, "customers") is None
    stored = spark.read.parquet(str(shop / "merchandise.parquet")).select("product_id").distinct().count()
    assert load_table(spark, out, "products").count() > stored
    assert load_table(spark, out, "orders") is not None
