"""Properties that must hold whatever the data: reruns, partitioning, totals."""

from __future__ import annotations

from comparing import assert_same_rows
from tillroll.plans import loading, reports
from tillroll.schemas import CUSTOMERS, ORDERS, PRODUCTS
from tillroll.sources.files import load_table


def test_loading_again_adds_nothing(spark, odd, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    loading.load_all(spark, odd, first)
    tables = {spec.name: load_table(spark, first, spec.name) for spec in (CUSTOMERS, PRODUCTS, ORDERS)}
    again = loading.load_all(spark, odd, second, customers=tables["customers"], products=tables["products"],
                             orders=tables["orders"])
    assert {r.table_name: r.rows_added for r in again.collect()} == {"customers": 0, "products": 0, "orders": 0}
    for spec in (CUSTOMERS, PRODUCTS, ORDERS):
        assert_same_rows(load_table(spark, second, spec.name).collect(), tables[spec.name].collect())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = reports.customer_summary(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = reports.customer_summary(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many)


def test_totals_agree_across_summaries(spark, sf001):
    rows = {r.check_name: r for r in reports.cross_summary_consistency(spark, sf001).collect()}
    revenue = rows["Revenue Consistency"]
    assert revenue.daily_total == revenue.monthly_total >= revenue.customer_total
    daily = reports.daily_sales_summary(spark, sf001).agg({"total_revenue": "sum"}).first()[0]
    products = reports.reconcile_product_revenue(spark, sf001).first()
    assert daily == products.actual_revenue


def test_summaries_from_a_snapshot_equal_summaries_from_stored_tables(spark, odd, tmp_path):
    from tillroll.operators.summaries import customer_summary, monthly_sales_summary
    from tillroll.plans.common import Shop

    snap = str(tmp_path / "current")
    counts = {r.table_name: r.rows for r in loading.snapshot_current_tables(spark, odd, snap).collect()}
    stored, snapshot = Shop(spark, odd), Shop(spark, odd, current_dir=snap)
    assert counts["orders"] == snapshot.orders.count() == stored.orders.count()
    assert_same_rows(customer_summary(snapshot.customers, snapshot.orders).collect(),
                     customer_summary(stored.customers, stored.orders).collect())
    assert_same_rows(monthly_sales_summary(snapshot.orders).collect(), monthly_sales_summary(stored.orders).collect())
