"""Landed gauge readings: current versions, validation, scans and the stored table.

A record (``reading_id``) can land several times: exact copies of one delivery,
and later revisions with a newer ``revised_at``.  The current version of a record
is its latest revision.  Resolving it is one aggregation keyed by ``reading_id``;
records have only a few versions each, so the key has no hot groups even when one
site delivers a large share of all rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast import session

from gaugecast.sources import catalog
from gaugecast.sources.tables import GAUGE_READINGS, READING_COLUMNS

REASONS = ("unknown_site", "unlisted_parameter", "unused_parameter", "missing_value")

DEFAULT_START = "2023-01-01"
DEFAULT_END = "2026-01-01"

# Buckets of the stored current-state table, hashed on reading_id.
STORE_BUCKETS = 64


def current_versions(readings: DataFrame) -> DataFrame:
    """One row per ``reading_id``: its version with the latest ``revised_at``.

    Rows equal in ``reading_id`` and ``revised_at`` are copies of one version, so
    which copy wins does not change the row; ``seq`` only makes the pick stable.
    """
    cols = [c for c in readings.columns]
    return (
        readings.groupBy("reading_id")
        .agg(F.max_by(F.struct(*cols), F.struct("revised_at", "seq")).alias("_r"))
        .select(*[F.col("_r")[c].alias(c) for c in cols])
    )


def current_values(readings: DataFrame) -> DataFrame:
    """Current ``reading_id, site_id, ts, parameter_code, value, seq`` of every record.

    Revisions never move a record to another site, time or parameter.  With those as
    grouping keys, filters on them reach the scan before records are compared.
    """
    revision = F.unix_micros("revised_at")
    latest = [F.max_by(c, revision).alias(c) for c in ("value", "seq")]
    return readings.groupBy("reading_id", "site_id", "ts", "parameter_code").agg(*latest)


def value_missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def with_site_listing(current: DataFrame, sites: DataFrame) -> DataFrame:
    """Adds ``_known`` (site in the catalog) and ``_listed`` (code listed by the site)."""
    listing = sites.select("site_id", F.col("parameter_codes").alias("_codes"), F.lit(True).alias("_known"))
    return (
        current.join(listing, "site_id", "left")
        .withColumn("_known", F.coalesce(F.col("_known"), F.lit(False)))
        .withColumn(
            "_listed",
            F.coalesce(F.array_contains(F.col("_codes"), F.col("parameter_code")), F.lit(False)),
        )
        .drop("_codes")
    )


def failure_reason() -> Column:
    """First failing check of a current version, NULL when every check passes."""
    used = F.col("parameter_code").isin(*catalog.SENSOR_CODES)
    return (
        F.when(~F.col("_known"), F.lit(REASONS[0]))
        .when(~F.col("_listed"), F.lit(REASONS[1]))
        .when(~used, F.lit(REASONS[2]))
        .when(value_missing(F.col("value")), F.lit(REASONS[3]))
    )


def validate(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Current versions that cannot feed the wide grid, each with its first failing reason."""
    needed = readings.select("reading_id", "revised_at", "seq", "site_id", "parameter_code", "ts", "value")
    checked = with_site_listing(current_versions(needed), sites).withColumn("reason", failure_reason())
    return checked.where(F.col("reason").isNotNull()).select(
        "reading_id", "revised_at", "site_id", "parameter_code", "ts", "reason"
    )


def usable_readings(readings: DataFrame, sites: DataFrame, already_current: bool = False) -> DataFrame:
    """Current versions of known sites, listed sensor codes and present values.

    ``already_current`` says the rows are one version per record already (a
    current-state table), so the version dedupe and its shuffle are skipped.
    Returns ``reading_id, site_id, ts, parameter_code, value, seq``.
    """
    listing = sites.select("site_id", F.col("parameter_codes").alias("_codes"))
    needed = readings.select("reading_id", "site_id", "ts", "parameter_code", "value", "seq", "revised_at")
    return (
        (needed if already_current else current_values(needed))
        .where(F.col("parameter_code").isin(*catalog.SENSOR_CODES) & ~value_missing(F.col("value")))
        .join(listing, "site_id")
        .where(F.array_contains(F.col("_codes"), F.col("parameter_code")))
        .select("reading_id", "site_id", "ts", "parameter_code", "value", "seq")
    )


def scan_observations(
    readings: DataFrame,
    sites: DataFrame,
    site_ids: list[int] | None = None,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Current long readings of chosen sites and listed sensor codes over ``[start, end]``.

    NaN values become NULL; missing values are kept.  A site without readings
    simply contributes no rows.
    """
    chosen = sites if site_ids is None else sites.where(F.col("site_id").isin(*site_ids))
    listing = chosen.select("site_id", F.col("parameter_codes").alias("_codes"))
    current = current_values(readings)
    return (
        current.where(F.col("parameter_code").isin(*catalog.SENSOR_CODES))
        .where(F.to_date("ts").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .join(listing, "site_id")
        .where(F.array_contains(F.col("_codes"), F.col("parameter_code")))
        .select(
            "reading_id",
            "site_id",
            "ts",
            "parameter_code",
            F.nanvl(F.col("value"), F.lit(None).cast("double")).alias("value"),
            "seq",
        )
    )


def known_as_of(readings: DataFrame, as_of: str) -> DataFrame:
    """Only the rows that had landed by ``as_of``."""
    return readings.where(F.col("received_at") <= F.lit(as_of).cast("timestamp"))


def arrival_delays(readings: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per site and UTC day: distinct landed rows, late rows and the worst delay in seconds."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    return (
        readings.dropDuplicates(["reading_id", "revised_at"])
        .groupBy("site_id", F.to_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(delay_us > F.lit(threshold_seconds * 1_000_000), 1)).alias("late_rows"),
            F.max(F.expr("(unix_micros(received_at) - unix_micros(ts)) div 1000000")).alias(
                "max_delay_seconds"
            ),
        )
    )


# ---------------------------------------------------------------- stored table


def with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64("reading_id"), F.lit(buckets)).cast("int"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(GAUGE_READINGS + ", bucket int").parquet(path).select(*READING_COLUMNS)


def merge_into_store(
    spark: SparkSession, batch: DataFrame, path: str, buckets: int = STORE_BUCKETS
) -> None:
    """Merge a batch of landed rows into the current-state table at ``path``.

    The table is partitioned by a hash bucket of ``reading_id`` and holds one
    version per record.  The batch is reduced to its latest versions and
    compared with the stored versions (a scan of four key columns only):

    * records never stored before are appended to their buckets;
    * records whose batch version is newer replace the stored one, which
      rewrites only the buckets holding such records (staged first, so no job
      overwrites files it is reading);
    * older or equal versions change nothing.

    Merging is idempotent and order-free: replaying a batch, or landing an
    older version after a newer one, leaves the table as it was.
    """
    incoming = with_bucket(current_versions(batch.select(*READING_COLUMNS)), buckets)
    if not session.path_exists(spark, path):
        session.replace_partitions(spark, incoming, path, "bucket", sort_by=("ts",))
        return
    run = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    stored_keys = spark.read.schema(GAUGE_READINGS + ", bucket int").parquet(path).select(
        "bucket", "reading_id", F.col("revised_at").alias("_rev"), F.col("seq").alias("_seq")
    )
    # Joining on the bucket too lets dynamic partition pruning skip buckets the batch misses.
    compared = incoming.join(stored_keys, ["bucket", "reading_id"], "left").withColumn(
        "_action",
        F.when(F.col("_rev").isNull(), F.lit("new"))
        .when(F.struct("revised_at", "seq") > F.struct("_rev", "_seq"), F.lit("newer"))
        .otherwise(F.lit("stale")),
    )
    compared.where(F.col("_action") != "stale").drop("_rev", "_seq").write.parquet(run)
    staged = spark.read.schema(GAUGE_READINGS + ", bucket int, _action string").parquet(run)
    newer = staged.where(F.col("_action") == "newer").drop("_action")
    touched = newer.select("bucket").distinct()
    if touched.limit(1).count() > 0:
        kept = (
            spark.read.schema(GAUGE_READINGS + ", bucket int")
            .parquet(path)
            .join(touched, "bucket", "left_semi")
            .join(newer.select("reading_id"), "reading_id", "left_anti")
        )
        session.replace_partitions(spark, kept.unionByName(newer), path, "bucket", sort_by=("ts",))
    fresh = staged.where(F.col("_action") == "new").drop("_action")
    fresh.repartition("bucket").sortWithinPartitions("ts").write.mode("append").partitionBy("bucket").parquet(path)
    session.remove_own_folder(spark, run)
