"""The weekly end-to-end job.

Preflight, load the feed batches, standardise customers, refresh the
summaries, score quality and report run metrics -- one Spark application,
stopping at the first failed stage.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import clean, quality
from tillroll.operators.summaries import (
    customer_summary,
    daily_sales_summary,
    monthly_sales_summary,
    product_summary,
)
from tillroll.plans import loading
from tillroll.plans import quality as quality_plans
from tillroll.plans.common import evaluated
from tillroll.schemas import CUSTOMERS, ORDERS, PRODUCTS
from tillroll.session import run_folder
from tillroll.sources.files import load_table, save_json, save_table

STAGES = ("preflight", "load", "standardize", "summaries", "quality", "report")


def weekly_full_run(spark: SparkSession, data_dir: str, as_of: datetime | None = None,
                    out_dir: str | None = None, stop_on_violations: bool = False) -> DataFrame:
    """One row per stage: status, records produced and seconds taken; the
    quality stage also reports the overall quality score.  With
    ``stop_on_violations`` that stage fails when the validation gate does.  The run metrics are
    saved as JSON; a failed stage stops the run and later stages are SKIPPED."""
    out_dir = out_dir or run_folder(spark, "weekly")
    metrics: list[tuple[str, str, int | None, float | None, float]] = []

    def stage(name: str, fn):
        start = time.time()
        try:
            records, score = fn()
            metrics.append((name, "SUCCESS", records, score, time.time() - start))
            return True
        except Exception as err:
            metrics.append((name, f"FAILED: {err}", None, None, time.time() - start))
            return False

    def preflight():
        row = quality_plans.input_preflight(spark, data_dir).first()
        if row.status != "PASS":
            raise RuntimeError(f"missing inputs: {', '.join(row.missing)}")
        return (row.customers or 0) + (row.products or 0) + (row.orders or 0), None

    def load():
        stats = loading.load_all(spark, data_dir, f"{out_dir}/tables", as_of)
        return int(stats.agg(F.sum("rows_after")).first()[0] or 0), None

    def standardize():
        customers = load_table(spark, f"{out_dir}/tables", CUSTOMERS.name)
        save_table(clean.standardize_customers(customers), f"{out_dir}/tables", "customers_standardized")
        return load_table(spark, f"{out_dir}/tables", "customers_standardized").count(), None

    def summaries():
        # the merged tables hold one row per key already, so no deduplication
        tables = f"{out_dir}/tables"
        customers = load_table(spark, tables, "customers_standardized")
        products = load_table(spark, tables, PRODUCTS.name)
        orders = load_table(spark, tables, ORDERS.name)
        total = 0
        for name, df in (("customer_summary", customer_summary(customers, orders, as_of)),
                         ("product_summary", product_summary(products, orders, as_of)),
                         ("daily_sales_summary", daily_sales_summary(orders, as_of)),
                         ("monthly_sales_summary", monthly_sales_summary(orders, as_of))):
            save_table(df, f"{out_dir}/summaries", name)
            total += load_table(spark, f"{out_dir}/summaries", name).count()
        return total, None

    def score():
        tables = f"{out_dir}/tables"
        stored = quality.Tables(load_table(spark, tables, "customers_standardized"),
                                load_table(spark, tables, PRODUCTS.name),
                                load_table(spark, tables, ORDERS.name),
                                customer_summary=load_table(spark, f"{out_dir}/summaries", "customer_summary"))
        if stop_on_violations:
            quality_plans.enforce_gate(quality.validation_gate(stored))
        rules = [r for r in quality.rule_suite(as_of) if r.rule_id <= 15]
        scores = evaluated(quality.dimension_scores(quality.run_checks(stored, rules=rules, as_of=as_of)))
        save_json(scores, out_dir, "quality_scores")
        overall = scores.filter(F.col("dimension") == "overall").first()
        return int(overall.violations or 0), float(overall.score)

    def report():
        return len(metrics), None

    for name, fn in zip(STAGES, (preflight, load, standardize, summaries, score, report)):
        if not stage(name, fn):
            break
    done = {m[0] for m in metrics}
    rows = metrics + [(name, "SKIPPED", None, None, 0.0) for name in STAGES if name not in done]
    result = spark.createDataFrame(
        rows, "stage string, status string, records bigint, quality_score double, seconds double")
    save_json(result, out_dir, "run_metrics")
    return result
