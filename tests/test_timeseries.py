"""Windowed operators against brute-force Python on small irregular series.

Bucket and chunk sizes are made tiny so that margins between buckets are
exercised; results must not depend on them.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from gaugecast.operators import features as feat
from gaugecast.operators import horizons
from gaugecast.operators import timeseries as ts_ops

H = dt.timedelta(hours=1)
T0 = dt.datetime(2025, 3, 1, 0, 0)


def _series(seed=7, sites=(1, 2), n=160):
    """Made-up irregular 15-minute series with gaps, NULLs and one lone site."""
    rng = random.Random(seed)
    rows = []
    for s in sites:
        t = T0
        for _ in range(n):
            t += dt.timedelta(minutes=15 * rng.choice([1, 1, 1, 2, 4, 9]))
            q = None if rng.random() < 0.1 else round(rng.uniform(100, 3000), 1)
            w = None if rng.random() < 0.15 else round(rng.uniform(2, 25), 2)
            rows.append((s, t, w, q))
    rows.append((3, T0, 10.0, 500.0))
    return rows


SCHEMA = "site_id bigint, ts timestamp, water_temp_c double, discharge_cfs double"


@pytest.mark.parametrize("bucket_hours", [2, 6, 24 * 7])
def test_exact_lags_and_rolling_means(spark, bucket_hours):
    rows = _series()
    df = spark.createDataFrame(rows, SCHEMA).withColumn("time_zone", F.lit("America/New_York"))
    out = {
        (r["site_id"], r["ts"]): r
        for r in feat.window_features(df, bucket_us=max(bucket_hours * ts_ops.HOUR_US, ts_ops.DAY_US)).collect()
    }
    by_key = {(s, t): (w, q) for s, t, w, q in rows}
    assert len(out) == len(rows)
    for (s, t), r in out.items():
        q = by_key[(s, t)][1]
        q1 = by_key.get((s, t - H), (None, None))[1]
        q3 = by_key.get((s, t - 3 * H), (None, None))[1]
        d1 = None if q is None or q1 is None else q - q1
        d3 = None if q is None or q3 is None else (q - q3) / 3.0
        assert r["discharge_delta_1hr_cfs"] == pytest.approx(d1) if d1 is not None else r["discharge_delta_1hr_cfs"] is None
        assert r["discharge_delta_3hr_cfs"] == pytest.approx(d3) if d3 is not None else r["discharge_delta_3hr_cfs"] is None
        for hours in (3, 12, 24):
            vals = [w for (s2, t2), (w, _) in by_key.items() if s2 == s and t - hours * H < t2 <= t and w is not None]
            want = sum(vals) / len(vals) if vals else None
            got = r[f"water_temp_roll_{hours}hr"]
            assert (got is None and want is None) or got == pytest.approx(want)


def test_row_index_matches_row_number(spark):
    rows = _series(seed=3)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["site_id"], r["ts"]): r["row_index"] for r in ts_ops.with_row_index(df, "site_id", "ts", bucket_us=ts_ops.HOUR_US).collect()}
    for s in {r[0] for r in rows}:
        times = sorted(t for s2, t, _, _ in rows if s2 == s)
        for i, t in enumerate(times):
            assert got[(s, t)] == i


@pytest.mark.parametrize("chunk_rows", [200, 8192])
def test_horizon_expansion_matches_brute_force(spark, chunk_rows, monkeypatch):
    monkeypatch.setattr(ts_ops, "DEFAULT_CHUNK_ROWS", chunk_rows)
    rows = _series(seed=11, n=260)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("label", (F.col("discharge_cfs") > 1500).cast("int"))
    indexed = horizons.indexed(df)
    m = ts_ops.with_row_margin(indexed, "site_id", "row_index", 192, chunk_rows)
    assert m.count() >= len(rows)
    got = {
        (r["site_id"], r["ts"], r["hours_ahead"]): (r["label"], r["target_ts"])
        for r in horizons.expand(indexed, ["site_id", "ts"]).collect()
    }
    want = {}
    for s in {r[0] for r in rows}:
        ser = sorted((t, q) for s2, t, _, q in rows if s2 == s)
        for i, (t, _) in enumerate(ser):
            for h in range(1, 49):
                j = i + 4 * h
                if j < len(ser):
                    tq = ser[j]
                    want[(s, t, h)] = (None if tq[1] is None else int(tq[1] > 1500), tq[0])
    assert got == want
    n = {s: sum(1 for r in rows if r[0] == s) for s in {r[0] for r in rows}}
    assert len(got) == sum(max(0, n[s] - 4 * h) for s in n for h in range(1, 49))


def test_asof_join_takes_latest_non_null_per_column(spark):
    left = spark.createDataFrame(
        [(1, T0 + dt.timedelta(minutes=m)) for m in (0, 15, 59, 60, 61, 200, 1000)] + [(2, T0)],
        "site_id bigint, ts timestamp",
    )
    right_rows = [
        (1, T0, 1.0, 10.0),
        (1, T0 + H, None, 11.0),
        (1, T0 + 3 * H, 3.0, None),
        (2, T0 + H, 5.0, 5.0),
    ]
    right = spark.createDataFrame(right_rows, "site_id bigint, ts timestamp, a double, b double")
    got = {
        (r["site_id"], r["ts"]): (r["a"], r["b"])
        for r in ts_ops.asof_join(left, right, "site_id", "ts", ["a", "b"]).collect()
    }
    assert len(got) == 8
    for (s, t), (a, b) in got.items():
        cands = sorted(r for r in right_rows if r[0] == s and r[1] <= t)
        wa = next((r[2] for r in reversed(cands) if r[2] is not None), None)
        wb = next((r[3] for r in reversed(cands) if r[3] is not None), None)
        assert (a, b) == (wa, wb)


@pytest.mark.parametrize("bucket_hours, chunk_rows", [(3, 7), (24 * 7, 50), (24 * 7, 8192)])
def test_runs_match_brute_force(spark, bucket_hours, chunk_rows, monkeypatch):
    monkeypatch.setattr(ts_ops, "DEFAULT_CHUNK_ROWS", chunk_rows)
    rng = random.Random(21)
    rows = []
    for s in (1, 2):
        t = T0
        for _ in range(300):
            t += dt.timedelta(minutes=15 * rng.choice([1, 1, 2, 7]))
            rows.append((s, t, rng.choice(["Good", "Good", "Good", "Fair", "Poor", None])))
    rows.append((3, T0, "Good"))
    df = spark.createDataFrame(rows, "site_id bigint, ts timestamp, condition string")
    got = sorted(
        (r["site_id"], r["run_start"], r["run_end"], r["condition"], r["rows"])
        for r in ts_ops.runs(df, "site_id", "ts", "condition", bucket_us=bucket_hours * ts_ops.HOUR_US).collect()
    )
    want = []
    for s in (1, 2, 3):
        ser = sorted((t, c) for s2, t, c in rows if s2 == s)
        start = 0
        for i in range(1, len(ser) + 1):
            if i == len(ser) or ser[i][1] != ser[start][1]:
                want.append((s, ser[start][0], ser[i - 1][0], ser[start][1], i - start))
                start = i
    assert got == sorted(want, key=lambda x: (x[0], x[1]))


def test_time_filters_reach_the_scan_of_readings(spark, small_dir):
    from gaugecast.sources import readings, tables

    rows = readings.current_values(tables.load(spark, small_dir, "gauge_readings")).where("ts > timestamp'2025-12-01'")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(ts," in plan and "SortAggregate" not in plan


def test_work_of_a_row_does_not_grow_with_the_look_back(spark):
    """A frame that starts at a fixed distance would be summed anew for every row."""
    rows = spark.range(10).selectExpr("1L AS site_id", "timestamp_seconds(id * 900) AS ts", "double(id) AS x")
    w = ts_ops.margin_window("site_id", "ts")
    means = ts_ops.with_time_margin(rows, "site_id", "ts", ts_ops.DAY_US).select(ts_ops.trailing_mean("x", ts_ops.DAY_US, w))
    plan = means._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("specifiedwindowframe") == plan.count("specifiedwindowframe(RangeFrame, unboundedpreceding$()") > 0
