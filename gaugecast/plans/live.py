"""Live path: each site's recent window as known at a time, its forecast anchor,
the 48-hour fan-out and the right-now summary.

The live window is bounded (60 to 84 hours per site), so per-site windows over
it hold a few hundred rows at most; the expensive part is the scan of the
readings that had landed by ``as_of``, which Spark prunes on ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugecast import session
from gaugecast.functions.numeric import round_half_even
from gaugecast.ml import spec as model_spec
from gaugecast.ml.spec import DEFAULT_TEST_START
from gaugecast.operators import features as feat
from gaugecast.operators import horizons, timeseries
from gaugecast.plans import training
from gaugecast.plans.inputs import GRID_COLUMNS, Inputs
from gaugecast.sources import readings, weather
from gaugecast.sources.catalog import SENSOR_COLUMNS
from gaugecast.sources.weather import WEATHER_COLUMNS

LOOKBACK_HOURS = 60
LIVE_COLUMNS = SENSOR_COLUMNS + WEATHER_COLUMNS + feat.FEATURE_COLUMNS


def default_as_of(inp: Inputs) -> str:
    """The latest observation time in the readings, used as "now" when none is given."""
    return inp.readings.agg(F.date_format(F.max("ts"), session.TIME_FORMAT)).first()[0]


def resolve_as_of(inp: Inputs, as_of: str | None) -> str:
    return as_of if as_of is not None else default_as_of(inp)


def in_live_window(ts: F.Column, as_of: str) -> F.Column:
    """``ts`` at most ``as_of`` with its UTC date from ``date(as_of - 60h)`` to ``date(as_of + 1 day)``."""
    t = F.lit(as_of).cast("timestamp")
    first_day = F.to_date(t - F.expr(f"INTERVAL {LOOKBACK_HOURS} HOURS"))
    last_day = F.date_add(F.to_date(t), 1)
    return (ts <= t) & F.to_date(ts).between(first_day, last_day)


def known_inputs(spark: SparkSession, data_dir: str, as_of: str | None, long_record: bool = False) -> tuple[Inputs, str]:
    """Inputs whose readings are those received by ``as_of``."""
    base = Inputs(spark, data_dir, long_record=long_record)
    t = resolve_as_of(base, as_of)
    return Inputs(spark, data_dir, readings.known_as_of(base.readings, t), long_record=long_record), t


def window_rows(inp: Inputs, as_of: str) -> DataFrame:
    if inp.readings_are_current:
        # One version per record: the window can be cut before the pivot, and
        # the time filter reaches the parquet scan of the stored table.
        cut = Inputs(inp.spark, inp.data_dir, inp.readings.where(in_live_window(F.col("ts"), as_of)), True)
        return cut.grid.select(*GRID_COLUMNS)
    return inp.grid.where(in_live_window(F.col("ts"), as_of)).select(*GRID_COLUMNS)


def live_frame(inp: Inputs, as_of: str) -> DataFrame:
    """Live feature rows: window rows, forecast weather as of ``as_of``, features."""
    rows = window_rows(inp, as_of)
    forecast_wx = weather.scan_weather_forecast(inp.payloads, as_of)
    with_wx = inp.with_weather(rows, forecast_wx)
    return feat.engineer_features(with_wx, inp.site_info).select("site_id", "ts", *LIVE_COLUMNS)


def filled(live: DataFrame) -> DataFrame:
    """Each live column carried forward per site over later NULLs, without limit."""
    w = Window.partitionBy("site_id").orderBy("ts")
    return live.select("site_id", "ts", *timeseries.carry_forward(LIVE_COLUMNS, w))


def anchors(live: DataFrame) -> DataFrame:
    """Per site: the latest live time and each column's latest non-NULL value."""
    return timeseries.latest_values(live, "site_id", "ts", LIVE_COLUMNS, "anchor_ts").select(
        "site_id", "anchor_ts", *LIVE_COLUMNS
    )


def fanout(anchor_rows: DataFrame, max_hours: int = horizons.MAX_HORIZON_HOURS) -> DataFrame:
    hours = F.sequence(F.lit(1), F.lit(max_hours)) if max_hours >= 1 else F.array().cast("array<int>")
    out = anchor_rows.select("*", F.explode(hours).alias("hours_ahead"))
    return out.select(
        "site_id",
        F.col("hours_ahead").cast("int").alias("hours_ahead"),
        "anchor_ts",
        (F.col("anchor_ts") + F.make_interval(hours=F.col("hours_ahead"))).alias("target_ts"),
        *LIVE_COLUMNS,
    )


def summary(anchor_rows: DataFrame, site_info: DataFrame) -> DataFrame:
    """Rounded right-now values; oxygen only for tailwater and turbidity only for mainstem sites."""
    rows = anchor_rows.join(site_info.select("site_id", "rubric"), "site_id", "left")
    r = F.col("rubric")
    return rows.select(
        "site_id",
        "anchor_ts",
        round_half_even(F.col("water_temp_c"), 1).alias("water_temp_c"),
        round_half_even(F.col("discharge_cfs"), 0).alias("discharge_cfs"),
        round_half_even(F.col("cloud_cover"), 0).alias("cloud_cover_pct"),
        round_half_even(F.col("precipitation"), 2).alias("precipitation_in"),
        round_half_even(F.col("conductance_uscm"), 0).alias("conductance_uscm"),
        F.when(r == "tailwater", round_half_even(F.col("dissolved_oxygen_mgl"), 1)).alias("dissolved_oxygen_mgl"),
        F.when(r == "mainstem", round_half_even(F.col("turbidity_fnu"), 1)).alias("turbidity_fnu"),
    )


def vocabulary(rows: DataFrame, spec: DataFrame) -> DataFrame:
    """Season and time-of-day indices in each site's frozen level lists (sites with a spec only)."""
    levels = spec.select("site_id", "season_levels", "time_of_day_levels")
    joined = rows.join(levels, "site_id")
    return joined.withColumns(
        {
            "season_index": model_spec.level_index(F.col("season"), F.col("season_levels")),
            "time_of_day_index": model_spec.level_index(F.col("time_of_day"), F.col("time_of_day_levels")),
        }
    )


# ------------------------------------------------------------------ jobs


def live_window(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    inp, t = known_inputs(spark, data_dir, as_of)
    return window_rows(inp, t)


def live_features(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    inp, t = known_inputs(spark, data_dir, as_of)
    return live_frame(inp, t)


def forward_fill(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    inp, t = known_inputs(spark, data_dir, as_of)
    return filled(live_frame(inp, t))


def latest_anchor(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    inp, t = known_inputs(spark, data_dir, as_of)
    return anchors(live_frame(inp, t))


def horizon_fanout(
    spark: SparkSession, data_dir: str, as_of: str | None = None, max_hours: int = horizons.MAX_HORIZON_HOURS
) -> DataFrame:
    inp, t = known_inputs(spark, data_dir, as_of)
    return fanout(anchors(live_frame(inp, t)), max_hours)


def current_summary(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    inp, t = known_inputs(spark, data_dir, as_of)
    return summary(anchors(live_frame(inp, t)), inp.site_info)


def apply_vocabulary(
    spark: SparkSession, data_dir: str, as_of: str | None = None, test_start: str = DEFAULT_TEST_START
) -> DataFrame:
    """Live rows' category indices by the level lists frozen from the full labelled history."""
    inp, t = known_inputs(spark, data_dir, as_of)
    spec = training.spec_frame(Inputs(spark, data_dir), test_start)
    return vocabulary(live_frame(inp, t), spec).select("site_id", "ts", "season_index", "time_of_day_index")
