"""Churn chances: who gets one, what they depend on, and how well they rank."""

from __future__ import annotations

from datetime import datetime

import pytest

from comparing import compare_with_sql
from tillroll.plans import loading, reports
from tillroll.plans.reports_sql import BUYERS_WHO_LEFT_SQL

AS_OF = datetime(2024, 5, 31)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_buyers_and_outcomes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    compare_with_sql(reports.churn_prediction(spark, data_dir).select("customer_id", "churned"), data_dir,
                     BUYERS_WHO_LEFT_SQL)


def test_ranking_on_unseen_month(spark, sf001):
    scored = reports.churn_prediction(spark, sf001).toPandas()
    assert len(scored) >= 1000 and scored.churn_probability.between(0, 1).all()
    ranks = scored.churn_probability.rank()
    gone, rest = ranks[scored.churned], ranks[~scored.churned]
    area = (gone.sum() - len(gone) * (len(gone) + 1) / 2) / (len(gone) * len(rest))
    assert area >= 0.65


def test_runs_after_a_load_in_the_same_session(spark, odd, tmp_path):
    """Loads count rows with observations, which used to get into the model's plan."""
    loading.load_customer_batches(spark, odd, out_dir=str(tmp_path))
    assert reports.churn_prediction(spark, odd).count() > 0
