"""The daily forecast, what drives it, and how reliable its probabilities are."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from gaugecast.functions import rubric
from gaugecast.ml import metrics
from gaugecast.plans import models

QUICK = {"maxIter": 3, "maxDepth": 3}


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    return models.ModelSet(spark, small_dir, params=QUICK, long_record=True).ensure()


def test_calibration_bins(spark):
    rows = [(1, 6, 2, 0.0, 0.3, 0.7), (1, 6, 1, 0.1, 0.29999999999999993, 0.6), (1, 6, 2, 0.0, 0.0, 1.0), (1, 7, 0, 1.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "site_id long, hours_ahead int, label int, p_poor double, p_fair double, p_good double")
    got = {tuple(r[:4]): tuple(r[4:]) for r in metrics.calibration(df).collect()}
    assert len(got) == 2 * 3 * 10
    for (site, hours, condition, b), found in got.items():
        k = rubric.CONDITIONS.index(condition)
        mine = [r for r in rows if r[:2] == (site, hours)]
        here = [r for r in mine if r[3 + k] >= b / 10 and (b == 9 or r[3 + k] < (b + 1) / 10)]
        mean = pytest.approx(sum(r[3 + k] for r in here) / len(here)) if here else None
        share = sum(r[2] == k for r in here) / len(here) if here else None
        assert found == (len(here), mean, share, len(mine), sum(r[2] == k for r in mine))
