"""Lazily built inputs shared by the jobs of one data folder.

Each property is a lazy DataFrame; nothing runs until a job writes or returns
a result, so Catalyst sees (and prunes) the whole plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast import session
from gaugecast.operators import features as feat
from gaugecast.operators import labels, pivot, timeseries
from gaugecast.sources import catalog, readings, tables, weather
from gaugecast.sources.catalog import SENSOR_COLUMNS
from gaugecast.sources.weather import WEATHER_COLUMNS

GRID_COLUMNS = ["site_id", "ts"] + SENSOR_COLUMNS
LABELLED_COLUMNS = (
    GRID_COLUMNS + WEATHER_COLUMNS + feat.FEATURE_COLUMNS + labels.LABEL_COLUMNS
)
LABELLED_SCHEMA = (
    "site_id bigint, ts timestamp, water_temp_c double, discharge_cfs double, "
    "conductance_uscm double, dissolved_oxygen_mgl double, turbidity_fnu double, "
    "temperature_2m double, surface_pressure double, precipitation double, cloud_cover double, "
    "discharge_delta_1hr_cfs double, discharge_delta_3hr_cfs double, discharge_stable_1hr int, "
    "water_temp_roll_3hr double, water_temp_roll_12hr double, water_temp_roll_24hr double, "
    "season string, time_of_day string, stocked_week_flag int, score_water_temp double, "
    "score_discharge double, score_stability double, score_dissolved_oxygen double, "
    "score_turbidity double, composite_score double, condition string"
)


class Inputs:
    """The landed tables of ``data_dir`` and the frames derived from them.

    ``readings`` may be replaced, for example by the rows known at a given time
    or by a stored current-state table (``readings_are_current``), whose rows
    need no version dedupe and may be cut by time before the pivot.

    ``long_record`` reads ``history_readings`` and ``history_weather``, a few sites over
    a longer time, in place of the tables of all sites.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        readings_df: DataFrame | None = None,
        readings_are_current: bool = False,
        long_record: bool = False,
    ):
        self.spark = session.prepare(spark)
        self.data_dir = data_dir
        self._readings = readings_df
        self.readings_are_current = readings_are_current
        self.long_record = long_record

    def fingerprint(self) -> str:
        """Changes with any file that the labelled history is made from."""
        names = ["history_readings", "history_weather"] if self.long_record else ["gauge_readings", "weather_payloads"]
        return session.fingerprint(self.spark, [tables.table_path(self.data_dir, n) for n in ("gauge_sites", *names)])

    def table(self, name: str) -> DataFrame:
        return tables.load(self.spark, self.data_dir, name)

    @cached_property
    def sites(self) -> DataFrame:
        return self.table("gauge_sites")

    @cached_property
    def codes(self) -> DataFrame:
        return self.table("parameter_codes")

    @cached_property
    def readings(self) -> DataFrame:
        return self._readings if self._readings is not None else self.table("history_readings" if self.long_record else "gauge_readings")

    @cached_property
    def payloads(self) -> DataFrame:
        return self.table("history_weather" if self.long_record else "weather_payloads")

    @cached_property
    def documents(self) -> DataFrame:
        return self.table("published_forecasts")

    @cached_property
    def site_info(self) -> DataFrame:
        return catalog.site_info(self.sites)

    @cached_property
    def usable(self) -> DataFrame:
        return readings.usable_readings(self.readings, self.sites, self.readings_are_current)

    @cached_property
    def grid(self) -> DataFrame:
        return pivot.pivot_readings(self.usable)

    @cached_property
    def archive_weather(self) -> DataFrame:
        return weather.land_weather(self.payloads.where(F.col("kind") == weather.ARCHIVE)).drop("kind")

    def with_weather(self, grid: DataFrame, hourly: DataFrame) -> DataFrame:
        return timeseries.asof_join(
            grid, hourly.select("site_id", "ts", *WEATHER_COLUMNS), "site_id", "ts", WEATHER_COLUMNS
        )

    @cached_property
    def features(self) -> DataFrame:
        """Grid rows with the nine engineered features."""
        return feat.engineer_features(self.grid, self.site_info)

    @cached_property
    def labelled_features(self) -> DataFrame:
        """Grid rows with features, scores and condition for sites of a known rubric."""
        rubrics = self.site_info.select("site_id", "rubric")
        return labels.label_rows(self.features.join(rubrics, "site_id"))

    @cached_property
    def labelled(self) -> DataFrame:
        """The labelled history: sensors, archive weather, features, scores, condition."""
        rubrics = self.site_info.select("site_id", "rubric").where(F.col("rubric").isNotNull())
        grid = self.grid.join(rubrics.select("site_id"), "site_id", "left_semi")
        with_wx = self.with_weather(grid, self.archive_weather)
        featured = feat.engineer_features(with_wx, self.site_info)
        return labels.label_rows(featured.join(rubrics, "site_id")).select(*LABELLED_COLUMNS)
