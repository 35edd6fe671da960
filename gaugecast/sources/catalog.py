"""Site catalog: normalised rubric, local zone and sensor columns per site.

The catalog grows with the number of sites, so joins against it are left to
Spark's size check (AQE turns them into broadcasts only when the measured side
is small).  The parameter dictionary is fixed at seven rows and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.functions import calendar, rubric

# Parameter codes that feed the wide grid and their wide column names.
SENSOR_CODES = {
    "00060": "discharge_cfs",
    "00010": "water_temp_c",
    "00095": "conductance_uscm",
    "00300": "dissolved_oxygen_mgl",
    "63680": "turbidity_fnu",
}

# Column order of the wide grid.
SENSOR_COLUMNS = [
    "water_temp_c",
    "discharge_cfs",
    "conductance_uscm",
    "dissolved_oxygen_mgl",
    "turbidity_fnu",
]

# Sensors each rubric uses as model features, in feature order.
RUBRIC_SENSORS = {
    "tailwater": ["water_temp_c", "discharge_cfs", "conductance_uscm", "dissolved_oxygen_mgl"],
    "mainstem": ["water_temp_c", "discharge_cfs", "conductance_uscm", "turbidity_fnu"],
}


def site_info(sites: DataFrame) -> DataFrame:
    """``site_id, site_number, site_name, rubric, time_zone`` with rubric and zone normalised."""
    return sites.select(
        "site_id",
        "site_number",
        "site_name",
        rubric.normalise_rubric(F.col("rubric")).alias("rubric"),
        calendar.zone("time_zone").alias("time_zone"),
    )


def site_codes(sites: DataFrame) -> DataFrame:
    """One row per (site_id, parameter_code) the site lists; a code listed twice counts once."""
    return sites.select(
        "site_id", F.explode(F.array_distinct("parameter_codes")).alias("parameter_code")
    ).where(F.col("parameter_code").isNotNull())


def station_catalog(sites: DataFrame, codes: DataFrame) -> DataFrame:
    """Each site's normalised rubric and zone with the wide column of every code it lists."""
    info = site_info(sites)
    listed = site_codes(sites)
    return (
        listed.join(F.broadcast(codes.select("parameter_code", "column_name")), "parameter_code")
        .join(info, "site_id")
        .select("site_id", "parameter_code", "site_number", "rubric", "time_zone", "column_name")
    )
