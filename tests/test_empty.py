"""Every query on tables with no rows at all."""

from __future__ import annotations

import inspect

import pytest

from tillroll.operators.feeds import FEED_RULES
from tillroll.plans import dashboard, jobs, loading, quality, reports
from tillroll.schemas import BASE_TABLES, FEED_SCHEMAS
from tillroll.sources.files import load_table

QUERIES = [(m.__name__.rsplit(".", 1)[1], name, fn) for m in (reports, quality, loading, dashboard, jobs)
           for name, fn in inspect.getmembers(m, inspect.isfunction)
           if fn.__module__ == m.__name__ and not name.startswith("_")
           and [p.name for p in inspect.signature(fn).parameters.values()
                if p.default is p.empty] == ["spark", "data_dir"]
           and inspect.signature(fn).return_annotation == "DataFrame"]


@pytest.fixture(scope="module")
def empty_shop(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty_shop")
    for spec in BASE_TABLES:
        spark.createDataFrame([], spec.schema).write.parquet(str(folder / f"{spec.stored}.parquet"))
    for name, schema in FEED_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("module,name,fn", QUERIES, ids=[f"{m}.{n}" for m, n, _ in QUERIES])
def test_runs_on_empty_tables(spark, empty_shop, tmp_path, module, name, fn):
    kwargs = {"out_dir": str(tmp_path / "out")} if "out_dir" in inspect.signature(fn).parameters else {}
    rows = fn(spark, empty_shop, **kwargs).collect()
    assert isinstance(rows, list)


def test_empty_summaries_and_scores(spark, empty_shop):
    assert reports.customer_summary(spark, empty_shop).count() == 0
    audit = reports.audit_daily_summary(spark, empty_shop).first()
    assert audit.total_days == 0 and audit.total_daily_revenue is None
    completeness = {r.table_name: r.completeness_pct for r in quality.profile_completeness(spark, empty_shop).collect()}
    assert set(completeness.values()) == {0}
    assert {r.status for r in quality.check_completeness(spark, empty_shop).collect()} == {"PASS"}


def test_empty_csv_files_add_nothing(spark, empty_shop, tmp_path):
    """Files with a header and no line."""
    for spec in BASE_TABLES:
        header = ["batch_id", "line_no", *FEED_RULES[spec.name].columns]
        (tmp_path / "files" / spec.name).mkdir(parents=True)
        (tmp_path / "files" / spec.name / "part.csv").write_text(",".join(header) + "\n")
    files, out = str(tmp_path / "files"), str(tmp_path / "out")
    assert loading.load_csv_files(spark, empty_shop, files, out_dir=out).count() == 0
    assert load_table(spark, out, "orders").count() == 0
