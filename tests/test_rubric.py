"""Rubric scores, conditions and calendar features on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gaugecast.functions import calendar
from gaugecast.operators import features as feat
from gaugecast.operators import labels

TAIL = "water_temp_c double, discharge_cfs double, dissolved_oxygen_mgl double, discharge_stable_1hr int"
MAIN = "water_temp_c double, discharge_cfs double, turbidity_fnu double"


def _label(spark, rows, schema, rubric_name):
    df = spark.createDataFrame(rows, schema).withColumn("rubric", F.lit(rubric_name))
    for c in ["water_temp_c", "discharge_cfs", "dissolved_oxygen_mgl", "turbidity_fnu"]:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double"))
    if "discharge_stable_1hr" not in df.columns:
        df = df.withColumn("discharge_stable_1hr", F.lit(None).cast("int"))
    return labels.label_rows(df).collect()


def test_ideal_tailwater_row_is_good(spark):
    (r,) = _label(spark, [(14.0, 1000.0, 9.0, 1)], TAIL, "tailwater")
    assert r["composite_score"] == 9.0 and r["condition"] == "Good"


def test_missing_tailwater_readings_score_neutral(spark):
    (r,) = _label(spark, [(None, 1000.0, None, None)], TAIL, "tailwater")
    assert (r["score_water_temp"], r["score_dissolved_oxygen"], r["score_stability"]) == (1.5, 1.0, 0.5)


def test_extreme_tailwater_row_is_poor(spark):
    (r,) = _label(spark, [(28.0, 9000.0, 3.0, 0)], TAIL, "tailwater")
    assert r["condition"] == "Poor"


def test_mainstem_flood_scores_zero_discharge(spark):
    (r,) = _label(spark, [(28.0, 4500.0, 20.0)], MAIN, "mainstem")
    assert r["score_discharge"] == 0.0 and r["condition"] == "Poor"


def test_ideal_mainstem_row_is_good(spark):
    (r,) = _label(spark, [(14.0, 1200.0, 3.0)], MAIN, "mainstem")
    assert r["composite_score"] == 7.0 and r["condition"] == "Good"


@pytest.mark.parametrize(
    "value, points",
    [(10.0, 3.0), (18.0, 3.0), (9.99, 2.0), (18.01, 2.0), (21.0, 2.0), (21.01, 1.0), (24.0, 1.0), (3.99, 0.0)],
)
def test_water_temp_band_edges(spark, value, points):
    (r,) = _label(spark, [(value, 1000.0, 9.0, 1)], TAIL, "tailwater")
    assert r["score_water_temp"] == points


def test_nan_reading_counts_as_missing(spark):
    (r,) = _label(spark, [(float("nan"), 1000.0, 9.0, 1)], TAIL, "tailwater")
    assert r["score_water_temp"] == 1.5


def test_stocking_weeks_cover_spring_and_summer_2024(spark):
    weeks = calendar.stocking_weeks(calendar.years_frame(spark, [2024]))
    mondays = {r["week_start"] for r in weeks.collect()}
    day = dt.date(2024, 4, 1)
    while day <= dt.date(2024, 7, 31):
        assert day - dt.timedelta(days=day.weekday()) in mondays
        day += dt.timedelta(days=1)
    assert {dt.date(2024, 8, 19), dt.date(2024, 8, 26), dt.date(2024, 9, 30)} <= mondays


def test_stocking_flag_january_and_may(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 15, 12, 0),), (dt.datetime(2024, 5, 15, 12, 0),)], "ts timestamp"
    )
    flags = [
        r[0]
        for r in df.orderBy("ts").select(feat.stocked_week(calendar.local_date("ts", F.lit("America/New_York")))).collect()
    ]
    assert flags == [0, 1]


def test_stocking_flag_agrees_with_calendar_table(spark):
    """The per-row flag and the generated calendar agree on every day of three years."""
    days = spark.range(0, 3 * 366).select(F.date_add(F.lit("2023-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    weeks = calendar.stocking_weeks(calendar.years_frame(spark, [2022, 2023, 2024, 2025, 2026]))
    joined = days.withColumn("ws", calendar.week_start(F.col("d"))).join(
        weeks.select(F.col("week_start").alias("ws"), F.lit(1).alias("hit")).distinct(), "ws", "left"
    )
    bad = joined.where(F.coalesce("hit", F.lit(0)) != feat.stocked_week(F.col("d")))
    assert bad.count() == 0


def test_local_display_time_keeps_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 7, 11, 22, 0), 636.0)], "ts timestamp, discharge_cfs double")
    (r,) = df.select("ts", calendar.display_time("ts", F.lit(None).cast("string")).alias("local")).collect()
    assert r["local"] == "2026-07-11 06:00 PM"
    assert r["ts"] == dt.datetime(2026, 7, 11, 22, 0)
