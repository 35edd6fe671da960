"""Forecast paths end to end on the smallest tables: models, publishing and the refresh stream."""

from __future__ import annotations

import glob
import json
import os

import pytest

from gaugecast.plans import models

SPLIT = "2025-12-31 06:00:00"


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    return models.ModelSet(spark, small_dir, SPLIT).ensure()


def test_models_train_and_score_holdout(spark, small_dir, trained):
    summary = trained.summary().collect()
    assert summary, "some site has training and test rows at this split"
    for r in summary:
        assert 0.0 <= r["accuracy"] <= 1.0 and 0.0 <= r["macro_f1"] <= 1.0
    holdout = models.predict_holdout(spark, small_dir, SPLIT)
    again = models.predict_holdout(spark, small_dir, SPLIT)
    keys = ["site_id", "ts", "hours_ahead"]
    diff = holdout.join(again.withColumnRenamed("prediction", "p2"), keys + ["label"]).where("prediction <> p2")
    assert diff.count() == 0
    assert holdout.count() == sum(r["test_rows"] for r in summary)
