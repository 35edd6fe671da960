"""Feature engineering on the wide readings grid.

Nine features per row: gap-aware discharge changes over exactly one and three
hours, a stability flag, trailing 3/12/24-hour water temperature means, the UTC
season, the local time of day, and whether the local week is a stocking week.
The lags and means share one window pass over ``(site_id, week bucket)``
partitions with a 24-hour margin; the calendar features are plain projections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.functions import calendar, rubric
from gaugecast.operators import timeseries as ts_ops

FEATURE_COLUMNS = [
    "discharge_delta_1hr_cfs",
    "discharge_delta_3hr_cfs",
    "discharge_stable_1hr",
    "water_temp_roll_3hr",
    "water_temp_roll_12hr",
    "water_temp_roll_24hr",
    "season",
    "time_of_day",
    "stocked_week_flag",
]

ROLLING_HOURS = (3, 12, 24)
LOOKBACK_US = 24 * ts_ops.HOUR_US


def stocked_week(local_day: Column) -> Column:
    """1 when the Monday on or before ``local_day`` starts a stocking week, else 0.

    Stocking Mondays of a year all fall inside that year (April to October), so
    the Monday only needs checking against its own year's calendar.
    """
    monday = F.trunc(local_day, "week")
    y = F.year(monday)
    apr1 = F.make_date(y, F.lit(4), F.lit(1))
    jul31 = F.make_date(y, F.lit(7), F.lit(31))
    labor_day = F.next_day(F.make_date(y, F.lit(8), F.lit(31)), "Mon")
    oct1 = F.make_date(y, F.lit(10), F.lit(1))
    hit = (
        ((monday >= F.trunc(apr1, "week")) & (monday <= jul31))
        | (monday == F.date_sub(labor_day, 14))
        | (monday == F.date_sub(labor_day, 7))
        | (monday == F.trunc(oct1, "week"))
    )
    return F.coalesce(hit.cast("int"), F.lit(0))


def discharge_lags(grid: DataFrame, bucket_us: int = ts_ops.DEFAULT_BUCKET_US) -> DataFrame:
    """``site_id, ts, discharge_cfs`` with discharge exactly 1 and 3 hours earlier."""
    m = ts_ops.with_time_margin(
        grid.select("site_id", "ts", "discharge_cfs"), "site_id", "ts", 3 * ts_ops.HOUR_US, bucket_us
    )
    w = ts_ops.margin_window("site_id", "ts")
    return ts_ops.keep_core(
        m.select(
            "site_id",
            "ts",
            "discharge_cfs",
            ts_ops.exact_lag("discharge_cfs", ts_ops.HOUR_US, w).alias("discharge_lag_1h"),
            ts_ops.exact_lag("discharge_cfs", 3 * ts_ops.HOUR_US, w).alias("discharge_lag_3h"),
            "_bucket",
            "_core",
        )
    )


def window_features(
    grid: DataFrame,
    stability_threshold: float = rubric.STABILITY_THRESHOLD_CFS,
    bucket_us: int = ts_ops.DEFAULT_BUCKET_US,
) -> DataFrame:
    """Adds the discharge changes, stability flag and trailing temperature means."""
    m = ts_ops.with_time_margin(grid, "site_id", "ts", LOOKBACK_US, bucket_us)
    w = ts_ops.margin_window("site_id", "ts")
    q = F.col("discharge_cfs")
    d1 = q - ts_ops.exact_lag("discharge_cfs", ts_ops.HOUR_US, w)
    d3 = (q - ts_ops.exact_lag("discharge_cfs", 3 * ts_ops.HOUR_US, w)) / F.lit(3.0)
    out = m.select(
        *m.columns,
        d1.alias("discharge_delta_1hr_cfs"),
        d3.alias("discharge_delta_3hr_cfs"),
        *[
            ts_ops.trailing_mean("water_temp_c", h * ts_ops.HOUR_US, w).alias(f"water_temp_roll_{h}hr")
            for h in ROLLING_HOURS
        ],
    )
    out = ts_ops.keep_core(out)
    return out.withColumn(
        "discharge_stable_1hr", rubric.stability_flag(F.col("discharge_delta_1hr_cfs"), stability_threshold)
    )


def calendar_features(df: DataFrame, tz_col: str = "time_zone") -> DataFrame:
    """Adds ``season`` (UTC month), ``time_of_day`` and ``stocked_week_flag`` (local clock)."""
    hour = calendar.local_hour("ts", tz_col)
    return df.withColumns(
        {
            "season": calendar.season("ts"),
            "time_of_day": calendar.time_of_day(hour),
            "stocked_week_flag": stocked_week(calendar.local_date("ts", tz_col)),
        }
    )


def engineer_features(
    grid: DataFrame,
    site_info: DataFrame,
    stability_threshold: float = rubric.STABILITY_THRESHOLD_CFS,
    bucket_us: int = ts_ops.DEFAULT_BUCKET_US,
) -> DataFrame:
    """The grid's own columns plus the nine features; needs each site's ``time_zone``.

    ``site_info`` is joined on ``site_id`` for the zone (a catalog-sized join
    that Spark broadcasts when the measured catalog is small).
    """
    zones = site_info.select("site_id", "time_zone")
    with_zone = grid.join(zones, "site_id", "left")
    out = calendar_features(window_features(with_zone, stability_threshold, bucket_us))
    return out.drop("time_zone")
