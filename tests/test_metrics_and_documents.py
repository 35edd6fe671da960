"""Metrics, class weights and published-document readers on hand-built inputs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gaugecast.functions import calendar
from gaugecast.ml import metrics
from gaugecast.plans import training

ROWS = "site_id bigint, hours_ahead int, label int, prediction int"


def test_macro_f1_uses_classes_seen(spark):
    df = spark.createDataFrame([(1, 1, 0, 0), (1, 1, 0, 0), (1, 1, 0, 0), (1, 1, 1, 0)], ROWS)
    (r,) = metrics.macro_f1(df).collect()
    assert r["macro_f1"] == pytest.approx(3 / 7)


def test_confusion_matrix_keeps_nine_cells(spark):
    df = spark.createDataFrame([(1, 1, 0, 0), (1, 6, 2, 1), (2, 1, 1, 1)], ROWS)
    cells = {(r["site_id"], r["actual"], r["predicted"]): r["rows"] for r in metrics.confusion_matrix(df).collect()}
    assert len(cells) == 18
    assert cells[(1, 0, 0)] == 1 and cells[(1, 2, 1)] == 1 and cells[(1, 1, 1)] == 0 and cells[(2, 1, 1)] == 1


def test_accuracy_by_horizon_reports_only_listed_horizons(spark):
    df = spark.createDataFrame([(1, 1, 0, 0), (1, 1, 1, 0), (1, 2, 0, 0), (1, 48, 2, 2)], ROWS)
    got = {(r["hours_ahead"]): (r["rows"], r["accuracy"]) for r in metrics.accuracy_by_horizon(df).collect()}
    assert got == {1: (2, 0.5), 48: (1, 1.0)}


def test_balanced_weights(spark):
    df = spark.createDataFrame([(1, 2), (1, 2), (1, 2), (1, 0)], "site_id bigint, label int")
    got = {r["label"]: (r["rows"], r["weight"]) for r in training.class_weights(df).collect()}
    assert got[2][0] == 3 and got[2][1] == pytest.approx(2 / 3)
    assert got[0] == (1, pytest.approx(2.0))


@pytest.fixture(scope="module")
def sites(spark):
    return spark.createDataFrame(
        [
            (11, "0001", " Upper Run ", 0.0, 0.0, "America/Chicago", "Tailwater ", [], dt.date(2020, 1, 1)),
            (12, "0002", "Lower Run", 0.0, 0.0, None, "mainstem", [], dt.date(2020, 1, 1)),
        ],
        "site_id bigint, site_number string, site_name string, latitude double, longitude double, "
        "time_zone string, rubric string, parameter_codes array<string>, installed_on date",
    )


def test_clock_labels(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 7, 24, 22, 0),), (dt.datetime(2026, 7, 25, 4, 15),)], "ts timestamp"
    )
    got = [
        (r[0], r[1])
        for r in df.orderBy("ts")
        .select(calendar.clock_label("ts", F.lit("America/New_York")), calendar.weekday_label("ts", F.lit("America/New_York")))
        .collect()
    ]
    assert got == [("6:00 PM", "Fri 6:00 PM"), ("12:15 AM", "Sat 12:15 AM")]
