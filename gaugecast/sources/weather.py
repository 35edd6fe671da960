"""Hourly weather decoded from raw request payloads.

Each payload body is JSON text with an ``hourly`` object of parallel arrays.
Bodies are parsed once into a VARIANT and the arrays extracted from it, so an
unreadable body yields NULLs instead of failing the job.  A payload is valid
when all five arrays exist with equal length; invalid payloads are kept aside
with a reason.

Payloads overlap in time (archive weeks are re-requested, forecasts come daily),
so landing keeps, for each site, kind and hour, the row of the latest request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEATHER_COLUMNS = ["temperature_2m", "surface_pressure", "precipitation", "cloud_cover"]
HOURLY_ARRAYS = ["time"] + WEATHER_COLUMNS
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"

ARCHIVE = "archive"
FORECAST = "forecast"


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Adds the five hourly arrays, ``reason`` (NULL when valid) and ``valid``."""
    v = F.try_parse_json(F.col("body"))
    arrays = {
        name: F.try_variant_get(v, f"$.hourly.{name}", "array<string>" if name == "time" else "array<double>")
        for name in HOURLY_ARRAYS
    }
    hourly = F.try_variant_get(v, "$.hourly", "variant")
    n = F.size(F.col("_h_time"))
    equal = None
    for name in WEATHER_COLUMNS:
        cond = F.size(F.col(f"_h_{name}")) == n
        equal = cond if equal is None else (equal & cond)
    missing = None
    for name in HOURLY_ARRAYS:
        cond = F.col(f"_h_{name}").isNull()
        missing = cond if missing is None else (missing | cond)
    out = payloads.select(
        *payloads.columns,
        *[arr.alias(f"_h_{name}") for name, arr in arrays.items()],
        v.isNull().alias("_unreadable"),
        hourly.isNull().alias("_no_hourly"),
    )
    reason = (
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(F.col("_unreadable"), F.lit("unreadable_json"))
        .when(F.col("_no_hourly"), F.lit("no_hourly"))
        .when(missing, F.lit("missing_array"))
        .when(~equal, F.lit("length_mismatch"))
    )
    return out.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop(
        "_unreadable", "_no_hourly"
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid payloads: ``payload_id, site_id, kind, requested_at, reason``."""
    return parsed.where(~F.col("valid")).select("payload_id", "site_id", "kind", "requested_at", "reason")


def explode_hours(parsed: DataFrame) -> DataFrame:
    """One row per hourly element of each valid payload, ``position`` counting from 1."""
    zipped = F.arrays_zip(*[F.col(f"_h_{n}").alias(n) for n in HOURLY_ARRAYS])
    return (
        parsed.where(F.col("valid"))
        .select("payload_id", "site_id", "kind", "requested_at", F.posexplode(zipped).alias("_pos", "_e"))
        .select(
            "payload_id",
            (F.col("_pos") + 1).cast("int").alias("position"),
            "site_id",
            "kind",
            "requested_at",
            F.try_to_timestamp(F.col("_e.time"), F.lit(TIME_FORMAT)).alias("ts"),
            *[F.col(f"_e.{n}").alias(n) for n in WEATHER_COLUMNS],
        )
    )


def decode_weather(payloads: DataFrame) -> DataFrame:
    return explode_hours(parse_payloads(payloads))


def latest_request_per_hour(hours: DataFrame, keys: list[str]) -> DataFrame:
    """For each key and hour keep the row of the latest request, ties to the larger payload id."""
    kept = F.struct(*WEATHER_COLUMNS, "payload_id")
    return (
        hours.where(F.col("ts").isNotNull())
        .groupBy(*keys, "ts")
        .agg(F.max_by(kept, F.struct("requested_at", "payload_id")).alias("_w"))
        .select(*keys, "ts", *[F.col(f"_w.{c}").alias(c) for c in WEATHER_COLUMNS + ["payload_id"]])
    )


def land_weather(payloads: DataFrame) -> DataFrame:
    """Hourly weather per ``site_id, kind, ts`` from the latest request for that hour."""
    return latest_request_per_hour(decode_weather(payloads), ["site_id", "kind"]).select(
        "site_id", "kind", "ts", *WEATHER_COLUMNS, "payload_id"
    )


def _in_dates(ts: Column, start: str, end: str) -> Column:
    return F.to_date(ts).between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def scan_weather_history(
    payloads: DataFrame,
    site_ids: list[int] | None = None,
    start: str = "2023-01-01",
    end: str = "2026-01-01",
) -> DataFrame:
    """Archive weather for chosen sites over ``[start, end]``, one row per site and hour."""
    chosen = payloads.where(F.col("kind") == ARCHIVE)
    if site_ids is not None:
        chosen = chosen.where(F.col("site_id").isin(*site_ids))
    landed = latest_request_per_hour(decode_weather(chosen), ["site_id"])
    return landed.where(_in_dates(F.col("ts"), start, end)).select(
        "site_id", "ts", *WEATHER_COLUMNS, "payload_id"
    )


def scan_weather_forecast(payloads: DataFrame, as_of: str) -> DataFrame:
    """Hourly rows of each site's latest valid forecast payload requested by ``as_of``.

    Other payloads are ignored even where the chosen one has NULLs; a time that
    repeats inside the chosen payload takes its later position.
    """
    parsed = parse_payloads(
        payloads.where((F.col("kind") == FORECAST) & (F.col("requested_at") <= F.lit(as_of).cast("timestamp")))
    ).where(F.col("valid"))
    chosen = parsed.groupBy("site_id").agg(
        F.max_by("payload_id", F.struct("requested_at", "payload_id")).alias("payload_id")
    )
    hours = explode_hours(parsed.join(chosen, ["site_id", "payload_id"], "left_semi"))
    kept = F.struct(*WEATHER_COLUMNS, "payload_id")
    return (
        hours.where(F.col("ts").isNotNull())
        .groupBy("site_id", "ts")
        .agg(F.max_by(kept, F.col("position")).alias("_w"))
        .select("site_id", "ts", *[F.col(f"_w.{c}").alias(c) for c in WEATHER_COLUMNS + ["payload_id"]])
    )
