"""Stored tables lose rows that a later run no longer has."""

from __future__ import annotations

import datetime as dt

from gaugecast.ml.spec import DEFAULT_TEST_START, HOURS_AHEAD, feature_spec
from gaugecast.plans import history, training
from gaugecast.plans.inputs import LABELLED_SCHEMA
from gaugecast.plans.models import ModelSet

T0 = dt.datetime(2025, 6, 1)
SITES = (
    "site_id bigint, site_number string, site_name string, latitude double, longitude double, "
    "time_zone string, rubric string, parameter_codes array<string>, installed_on date"
)


def _labelled(spark, sites):
    """Made-up labelled rows: one for each of ``sites``."""
    keys = spark.createDataFrame([(s, T0, "summer", "morning") for s in sites], "site_id bigint, ts timestamp, season string, time_of_day string")
    return spark.createDataFrame([], LABELLED_SCHEMA).unionByName(keys, allowMissingColumns=True)


def _stored_sites(spark, path):
    return sorted(r["site_id"] for r in history.read_labelled(spark, path).collect())


def test_sites_without_rows_leave_the_labelled_table(spark, tmp_path):
    path = str(tmp_path / "labelled")
    history.write_labelled(_labelled(spark, [1, 2, 3]), path)
    assert _stored_sites(spark, path) == [1, 2, 3]
    history.write_labelled(_labelled(spark, [1]), path, [1, 2])  # 2 is chosen and has no rows
    assert _stored_sites(spark, path) == [1, 3]
    history.write_labelled(_labelled(spark, [3, 4]), path)
    history.write_labelled(_labelled(spark, [3, 4]), path)
    assert _stored_sites(spark, path) == [1, 3, 4]  # 1 wasn't chosen
    assert spark.read.parquet(path).count() == 3  # for any other reader too


def test_backfill_leaves_other_sites_stored(spark, tmp_path, small_dir):
    target = str(tmp_path / "backfill")
    history.write_labelled(_labelled(spark, [-5]), f"{target}/labelled")
    assert history.backfill_conditions(spark, small_dir, target).where("site_id = -5").isEmpty()
    first = history.read_labelled(spark, f"{target}/labelled")
    assert first.where("site_id = -5").count() == 1 and first.where("site_id > 0").count() > 0


def test_models_follow_the_data(spark, tmp_path, small_dir):
    """Models of other data, or of data since changed, are never taken."""
    data = str(tmp_path / "data")
    for name in ("gauge_readings", "gauge_sites", "weather_payloads", "parameter_codes"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(50).write.parquet(f"{data}/{name}.parquet")
    before = ModelSet(spark, data).root
    assert ModelSet(spark, data).root == before != ModelSet(spark, data, hours=[24]).root
    spec = training.feature_spec(spark, data)
    assert sorted(map(tuple, training.read_specs(spark, before).collect())) == sorted(map(tuple, spec.collect()))
    spark.read.parquet(f"{small_dir}/gauge_readings.parquet").limit(7).write.mode("append").parquet(f"{data}/gauge_readings.parquet")
    assert ModelSet(spark, data).root != before


def test_spec_of_a_fixed_horizon_names_its_own_inputs(spark):
    rubrics = spark.createDataFrame([(1, "tailwater")], "site_id bigint, rubric string")
    spec = feature_spec(_labelled(spark, [1]), rubrics, DEFAULT_TEST_START)
    fixed = ModelSet(spark, "unused", hours=[24], include_hours_ahead=False).own_spec(spec).first()
    assert HOURS_AHEAD not in fixed["feature_columns"] and fixed["max_horizon_hours"] == 24 and fixed["hours_ahead_column"] is None
    assert ModelSet(spark, "unused").own_spec(spec).first() == spec.first()
