"""Long usable readings -> one wide row per site and observation time.

The pivot is a single aggregation keyed by ``(site_id, ts)``: each sensor column
takes the value with the smallest arrival ``seq`` among that code's readings,
expressed as ``min_by`` over a ``seq`` that is NULL for other codes.  ``seq``
is the arrival number of a landed version, so it orders the readings without
ties, and a plain ``long`` ordering keeps the aggregation hash-based.  The key is
fine-grained, so a site that delivers many overlapping series only makes its
cells wider, not its tasks longer; partial aggregation folds the copies before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.sources.catalog import SENSOR_CODES, SENSOR_COLUMNS

COLUMN_CODES = {column: code for code, column in SENSOR_CODES.items()}


def pivot_readings(usable: DataFrame) -> DataFrame:
    """``site_id, ts`` and the five sensor columns from usable long readings."""
    aggs = [
        F.min_by("value", F.when(F.col("parameter_code") == F.lit(COLUMN_CODES[column]), F.col("seq"))).alias(column)
        for column in SENSOR_COLUMNS
    ]
    return usable.groupBy("site_id", "ts").agg(*aggs)


def duplicate_cells(usable: DataFrame) -> DataFrame:
    """Per site: cells, cells with several usable readings, cells whose values disagree."""
    cells = usable.groupBy("site_id", "ts", "parameter_code").agg(
        F.count(F.lit(1)).alias("_n"),
        (F.min("value") != F.max("value")).alias("_disagree"),
    )
    return cells.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("_n") >= 2, 1)).alias("contested_cells"),
        F.count(F.when(F.col("_disagree"), 1)).alias("disagreeing_cells"),
    )


def grid_coverage(grid: DataFrame) -> DataFrame:
    """Per site and UTC day: rows on and off the 15-minute grid, coverage and sensor rows."""
    on_grid = (F.unix_micros("ts") % F.lit(15 * 60 * 1_000_000)) == 0
    return (
        grid.groupBy("site_id", F.to_date("ts").alias("day"))
        .agg(
            F.count(F.when(on_grid, 1)).alias("on_grid_rows"),
            F.count(F.when(~on_grid, 1)).alias("off_grid_rows"),
            F.count("discharge_cfs").alias("discharge_rows"),
            F.count("water_temp_c").alias("water_temp_rows"),
        )
        .withColumn("coverage", F.col("on_grid_rows") / F.lit(96.0))
        .select("site_id", "day", "on_grid_rows", "off_grid_rows", "coverage", "discharge_rows", "water_temp_rows")
    )
