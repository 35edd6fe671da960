"""Model inputs: feature lists per rubric, the frozen per-site spec, and encoding.

The spec of a site fixes what its model sees: feature order, the category
levels of ``season`` and ``time_of_day`` (sorted, taken from all the site's
labelled rows), the class order, the split date and the horizon.  Rows are
turned into plain ``array<double>`` inputs by column expressions, so encoding
stays in the JVM and runs wherever the rows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.functions import rubric
from gaugecast.operators.horizons import MAX_HORIZON_HOURS
from gaugecast.sources.catalog import RUBRIC_SENSORS
from gaugecast.sources.weather import WEATHER_COLUMNS

DEFAULT_TEST_START = "2025-08-01"
HOURS_AHEAD = "hours_ahead"
CATEGORY_COLUMNS = ["season", "time_of_day"]
FLAG_COLUMNS = ["discharge_stable_1hr", "stocked_week_flag"]

# Engineered features in model order (after sensors and weather).
ENGINEERED = [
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

FEATURES = {name: sensors + WEATHER_COLUMNS + ENGINEERED for name, sensors in RUBRIC_SENSORS.items()}
N_FEATURES = len(FEATURES["tailwater"])

SPEC_SCHEMA = (
    "site_id bigint, feature_columns array<string>, season_levels array<string>, "
    "time_of_day_levels array<string>, condition_order array<string>, test_start string, "
    "max_horizon_hours int, hours_ahead_column string"
)


def feature_names(rubric_col: Column) -> Column:
    """The rubric's feature list as an array column."""
    out = None
    for name, cols in FEATURES.items():
        arr = F.array(*[F.lit(c) for c in cols])
        out = F.when(rubric_col == name, arr) if out is None else out.when(rubric_col == name, arr)
    return out


def select_features(sites_with_rubric: DataFrame) -> DataFrame:
    """``site_id, position, feature`` from ``site_id, rubric`` rows."""
    return sites_with_rubric.select(
        "site_id", F.posexplode(feature_names(F.col("rubric"))).alias("_p", "feature")
    ).select("site_id", (F.col("_p") + 1).cast("int").alias("position"), "feature")


def feature_spec(labelled: DataFrame, rubrics: DataFrame, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    """One spec row per site with labelled rows (``rubrics`` gives ``site_id, rubric``)."""
    levels = labelled.groupBy("site_id").agg(
        F.array_sort(F.collect_set("season")).alias("season_levels"),
        F.array_sort(F.collect_set("time_of_day")).alias("time_of_day_levels"),
    )
    return levels.join(rubrics, "site_id").select(
        "site_id",
        F.concat(feature_names(F.col("rubric")), F.array(F.lit(HOURS_AHEAD))).alias("feature_columns"),
        "season_levels",
        "time_of_day_levels",
        F.array(*[F.lit(c) for c in rubric.CONDITIONS]).alias("condition_order"),
        F.lit(test_start).alias("test_start"),
        F.lit(MAX_HORIZON_HOURS).alias("max_horizon_hours"),
        F.lit(HOURS_AHEAD).alias("hours_ahead_column"),
    )


def level_index(value: Column, levels: Column) -> Column:
    """0-based position of ``value`` in ``levels``; NULL when NULL or unseen."""
    pos = F.array_position(levels, value)
    return F.when(pos > 0, (pos - 1).cast("int"))


def encode_value(name: str) -> Column:
    """One feature of a row as a double; categories by the spec's level lists."""
    if name == "season":
        return level_index(F.col("season"), F.col("season_levels")).cast("double")
    if name == "time_of_day":
        return level_index(F.col("time_of_day"), F.col("time_of_day_levels")).cast("double")
    return F.col(name).cast("double")


def feature_vector(with_spec: DataFrame, include_hours_ahead: bool = False) -> Column:
    """The row's model inputs in spec order as ``array<double>``, NULLs kept.

    ``with_spec`` rows carry the sensor, weather and feature columns plus the
    site's ``rubric``, ``season_levels`` and ``time_of_day_levels``.
    """
    out = None
    for name, cols in FEATURES.items():
        names = cols + ([HOURS_AHEAD] if include_hours_ahead else [])
        arr = F.array(*[encode_value(c) for c in names])
        cond = F.col("rubric") == name
        out = F.when(cond, arr) if out is None else out.when(cond, arr)
    return out
