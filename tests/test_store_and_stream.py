"""Current-state merges and the readings streams: idempotent, order-free, resumable."""

from __future__ import annotations

import datetime as dt
import math
import random
from gaugecast.sources import readings as R
from gaugecast.sources.tables import GAUGE_READINGS, READING_COLUMNS

T0 = dt.datetime(2025, 6, 1, 0, 0)


def _landed(n_ids=60, seed=5):
    """Made-up landed rows: revisions, exact copies, late old versions, NULL and NaN values."""
    rng = random.Random(seed)
    rows, seq = [], 0
    for rid in range(1, n_ids + 1):
        site = 101 if rid % 3 else 102
        code = ["00060", "00010", "00095", "00300", "63680", "99999"][rid % 6]
        ts = T0 + dt.timedelta(minutes=15 * (rid % 20))
        for v in range(rng.choice([1, 1, 2, 3])):
            seq += 1
            revised = T0 + dt.timedelta(hours=v)
            value = rng.choice([None, float("nan"), round(rng.uniform(1, 900), 2)]) if v == 2 else round(rng.uniform(1, 900), 2)
            received = revised + dt.timedelta(minutes=rng.choice([5, 30, 60 * 24 * 9]))
            row = (rid, rid * 10, site, code, ts, value, "cfs", "P", ["A"], revised, received, seq)
            rows.append(row)
            if rng.random() < 0.2:
                rows.append(row)  # an exact copy of a version
    return rows


def _plain(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _table(rows):
    return {r["reading_id"]: tuple(_plain(r[c]) for c in READING_COLUMNS if c != "seq") for r in rows}


def _df(spark, rows):
    return spark.createDataFrame(rows, GAUGE_READINGS)


def test_merge_is_idempotent_and_order_free(spark, tmp_path):
    rows = _landed()
    full = _table(R.current_versions(_df(spark, rows)).collect())
    ordered = sorted(rows, key=lambda r: (r[10], r[11]))
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    for chunk in (ordered[:40], ordered[40:90], ordered[90:]):
        R.merge_into_store(spark, _df(spark, chunk), a)
    R.merge_into_store(spark, _df(spark, ordered[40:90]), a)  # a replayed batch changes nothing
    for chunk in (ordered[90:], ordered[:40], ordered[40:90]):  # newer versions first, older after
        R.merge_into_store(spark, _df(spark, chunk), b)
    assert _table(R.read_store(spark, a).collect()) == full
    assert _table(R.read_store(spark, b).collect()) == full


def _write_landing(spark, rows, folder, files=4):
    ordered = sorted(rows, key=lambda r: (r[10], r[11]))
    size = len(ordered) // files + 1
    for i in range(files):
        part = ordered[i * size : (i + 1) * size]
        if part:
            _df(spark, part).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
    return f"{folder}/part*"
