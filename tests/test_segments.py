"""Learnt buyer segments and the daily quality trend."""

from __future__ import annotations

import numpy as np
import pytest

from comparing import compare_with_sql
from tillroll.plans import quality, reports
from tillroll.plans.quality_sql import QUALITY_TREND_SQL


def test_segments_are_close_groups(spark, sf001):
    found = reports.learn_customer_segments(spark, sf001).toPandas()
    assert found.customer_id.is_unique and set(found.segment) == {1, 2, 3, 4, 5}
    spend = found.spend.astype(float)
    x = np.stack([found.recency_days, np.log1p(found.orders), np.log1p(spend.clip(lower=0))], axis=1).astype(float)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    means = np.stack([x[found.segment == s].mean(axis=0) for s in range(1, 6)])
    far = ((x[:, None] - means) ** 2).sum(axis=2)
    own = far[np.arange(len(x)), found.segment - 1]
    assert own.sum() <= 0.35 * (x ** 2).sum()
    assert (own > far.min(axis=1) + 1e-9).mean() <= 0.01
    assert list(spend.groupby(found.segment).mean()) == sorted(spend.groupby(found.segment).mean(), reverse=True)
    again = reports.learn_customer_segments(spark, sf001).toPandas()
    assert found.sort_values("customer_id").segment.tolist() == again.sort_values("customer_id").segment.tolist()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quality_trend(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    compare_with_sql(quality.quality_trend(spark, data_dir), data_dir, QUALITY_TREND_SQL)
