"""Explicit schemas of the landed tables and a reader that applies them.

Reading with a declared schema keeps codes with leading zeros as text, keeps
timestamps as UTC instants, and lets the parquet scan prune columns and push
filters without a schema-inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GAUGE_SITES = (
    "site_id bigint, site_number string, site_name string, latitude double, "
    "longitude double, time_zone string, rubric string, parameter_codes array<string>, "
    "installed_on date"
)

PARAMETER_CODES = "parameter_code string, column_name string, unit string, description string"

GAUGE_READINGS = (
    "reading_id bigint, series_id bigint, site_id bigint, parameter_code string, "
    "ts timestamp, value double, unit string, approval string, qualifiers array<string>, "
    "revised_at timestamp, received_at timestamp, seq bigint"
)

WEATHER_PAYLOADS = (
    "payload_id bigint, site_id bigint, kind string, requested_at timestamp, "
    "latitude double, longitude double, body string"
)

PUBLISHED_FORECASTS = "doc_id bigint, published_at timestamp, document string"

SCHEMAS = {
    "gauge_sites": GAUGE_SITES,
    "parameter_codes": PARAMETER_CODES,
    "gauge_readings": GAUGE_READINGS,
    "weather_payloads": WEATHER_PAYLOADS,
    "published_forecasts": PUBLISHED_FORECASTS,
    "history_readings": GAUGE_READINGS,
    "history_weather": WEATHER_PAYLOADS,
}

READING_COLUMNS = [f.strip().split(" ")[0] for f in GAUGE_READINGS.split(",")]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
