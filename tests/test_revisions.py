"""The stored condition history equals a full rebuild after any sequence of runs."""

from __future__ import annotations

import datetime as dt
import random

from gaugecast.plans import revisions
from gaugecast.plans.inputs import Inputs
from gaugecast.sources.tables import GAUGE_READINGS, GAUGE_SITES

T0 = dt.datetime(2025, 6, 1, 22, 0)


def _landed():
    """Made-up readings of two days: late ones, revisions (some to missing), copies."""
    r = random.Random(9)
    rows, seq = [], 0
    for site, codes in ((1, ["00060", "00010", "00300"]), (2, ["00060", "63680"]), (3, ["00060"])):
        for k in range(40):
            for n, code in enumerate(codes):
                if r.random() < 0.2:
                    continue
                ts = T0 + dt.timedelta(minutes=15 * k)
                received = ts + dt.timedelta(minutes=r.choice([5, 5, 90, 2000]))
                for _ in range(r.choice([1, 1, 2, 3])):
                    seq += 1
                    value = r.choice([None, 5.0, 300.0, 520.0, 900.0, 3000.0])
                    row = (site * 10000 + k * 10 + n, n, site, code, ts, value, "u", None, None, received, received, seq)
                    rows += [row] * r.choice([1, 1, 2])
                    received += dt.timedelta(minutes=r.choice([60, 700]))
    return rows


def _tables(spark, folder):
    site = lambda k, rubric: (k, f"000{k}", "made up", None, None, None, rubric, ["00060", "00010", "00300", "63680"], dt.date(2020, 1, 1))
    spark.createDataFrame(_landed(), GAUGE_READINGS).write.parquet(f"{folder}/gauge_readings.parquet")
    spark.createDataFrame([site(1, " Tailwater"), site(2, "mainstem"), site(3, None)], GAUGE_SITES).write.parquet(f"{folder}/gauge_sites.parquet")


def test_history_follows_the_readings(spark, tmp_path):
    data, store = str(tmp_path / "data"), str(tmp_path / "store")
    _tables(spark, data)
    inp = Inputs(spark, data)
    state = lambda at: {(r["site_id"], r["ts"]): tuple(r) for r in revisions.rated(inp, at).collect()}
    at = [str(T0 + dt.timedelta(hours=h)) for h in (4, 9, 9, 30, 6, 200)]
    kinds = set()
    for since, until in [(at[0], at[1]), (at[1], at[2]), (at[1], at[3]), (at[3], at[4]), (at[0], at[5])]:
        got = {(r["site_id"], r["ts"]): tuple(r)[2:] for r in revisions.revise_conditions(spark, data, since, until, store).collect()}
        old, new = state(since), state(until)
        want = {}
        for key in old.keys() | new.keys():
            sides = [s[key][-2:] if key in s else (None, None) for s in (old, new)]
            change = "added" if key not in old else "removed" if key not in new else "changed"
            if sides[0] != sides[1]:
                want[key] = (change, *sides[0], *sides[1])
        assert got == want
        kinds |= {c for c, *_ in want.values()}
        stored = revisions.ConditionStore(spark, store).rows().collect()
        assert sorted(map(repr, map(tuple, stored))) == sorted(map(repr, new.values()))
    assert kinds == {"added", "removed", "changed"}


def test_spans_skip_the_days_between(spark):
    cells = spark.createDataFrame([(dt.datetime(2025, 1, d, 5),) for d in (3, 1, 2, 20, 30)], "ts timestamp")
    spans = revisions.day_spans(cells, most=2)
    assert [(a.day, b.day) for a, b in spans] == [(1, 3), (20, 30)]
