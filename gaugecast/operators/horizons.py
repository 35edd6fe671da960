"""Multi-horizon training rows: each labelled row paired with the label some rows later.

A site's rows are numbered in time order (see :func:`timeseries.with_row_index`);
the row ``4 * h`` places later gives the label for ``h`` hours ahead.  The look-up
runs over ``(site, index chunk)`` partitions with a margin of the largest
offset, so a site with most of the rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugecast.operators import timeseries as ts_ops

MAX_HORIZON_HOURS = 48
ROWS_PER_HOUR = 4  # the wide grid holds one row per 15 minutes


def indexed(labelled: DataFrame) -> DataFrame:
    """Labelled rows with their 0-based ``row_index`` within the site."""
    return ts_ops.with_row_index(labelled, "site_id", "ts")


def expand(
    indexed_rows: DataFrame,
    carry: list[str],
    target_value: str = "label",
    max_hours: int = MAX_HORIZON_HOURS,
    rows_per_hour: int = ROWS_PER_HOUR,
    hours: list[int] | None = None,
) -> DataFrame:
    """One row per (row, hours ahead) whose target row exists.

    Output: ``carry`` columns of the source row, ``hours_ahead`` and, from the
    row ``rows_per_hour * hours_ahead`` places later, ``target_ts`` and
    ``target_value`` (renamed ``label``).  ``hours`` restricts the horizons.
    """
    out = _with_targets(indexed_rows, carry, target_value, max_hours, rows_per_hour, hours)
    return out.select(*dict.fromkeys(carry), F.inline("ahead"))


def together(indexed_rows: DataFrame, carry: list[str], hours: list[int] | None = None) -> DataFrame:
    """The rows of :func:`expand`, those of one source row as an array ``ahead``."""
    out = _with_targets(indexed_rows, carry, "label", MAX_HORIZON_HOURS, ROWS_PER_HOUR, hours)
    return out.where(F.size("ahead") > 0)


def _with_targets(
    indexed_rows: DataFrame, carry: list[str], target_value: str, max_hours: int, rows_per_hour: int, hours: list[int] | None
) -> DataFrame:
    """``carry`` and ``ahead``: ``hours_ahead, label, target_ts`` for each wanted hour whose target row exists.

    Every ``rows_per_hour``-th row forms a series of its own, in which the targets are the next rows.
    """
    wanted = hours if hours is not None else list(range(1, max_hours + 1))
    first, last = min(wanted), max(wanted)
    m = ts_ops.with_row_margin(
        indexed_rows.select(*dict.fromkeys(carry + ["site_id", "ts", "row_index", target_value])),
        "site_id",
        "row_index",
        rows_per_hour * last,
    )
    w = Window.partitionBy("site_id", "_chunk", F.col("row_index") % rows_per_hour).orderBy("row_index")
    later = F.collect_list(F.struct(F.col(target_value).alias("v"), F.col("ts").alias("t"))).over(w.rowsBetween(first, last))
    rows = ts_ops.keep_core_chunk(m.select(*dict.fromkeys(carry), later.alias("_later"), "_chunk", "_core"))
    hour = lambda x, i: F.struct((i + first).alias("hours_ahead"), x["v"].alias("label"), x["t"].alias("target_ts"))
    ahead = F.transform("_later", hour)
    if len(set(wanted)) <= last - first:
        ahead = F.filter(ahead, lambda a: a["hours_ahead"].isin(*wanted))
    return rows.select(*dict.fromkeys(carry), ahead.alias("ahead"))


def horizons_per_row(row_index: Column, rows_in_site: Column, max_hours: int = MAX_HORIZON_HOURS) -> Column:
    """How many horizon rows a labelled row yields: ``min(max_hours, (n - 1 - i) div 4)``."""
    return F.least(
        F.lit(max_hours), F.floor((rows_in_site - 1 - row_index) / F.lit(ROWS_PER_HOUR))
    ).cast("long")


def split_of(ts: Column, test_start: str) -> Column:
    return F.when(ts >= F.lit(test_start).cast("timestamp"), F.lit("test")).otherwise(F.lit("train"))
