"""Time-series building blocks keyed by a series column (normally ``site_id``).

Window work is never partitioned by the series key alone: one site may hold a
large share of all rows, which would put it in a single task.  Instead:

* look-back windows of bounded length (exact lags, rolling means) run over
  ``(key, time bucket)`` partitions, and every row in the last ``lookback`` of
  a bucket is copied into the next bucket as a margin row that is only read;
* look-ups by row offset (horizon labels) first give each row its global index
  within its series, computed from per-bucket counts, then run over
  ``(key, index chunk)`` partitions with a margin of ``max_offset`` rows;
* the unbounded as-of look-up to hourly weather is an equi-join on
  ``(key, hour)`` against weather intervals exploded to the hours they cover,
  plus a one-row-per-series join for times after the last weather row.

All results are exact and do not depend on bucket or chunk sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE_US = 60 * 1_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

DEFAULT_BUCKET_US = 7 * DAY_US
DEFAULT_CHUNK_ROWS = 8192


def micros(ts: str | Column) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


# --------------------------------------------------------- bounded look-back


def with_time_margin(
    df: DataFrame, key: str, ts: str, lookback_us: int, bucket_us: int = DEFAULT_BUCKET_US
) -> DataFrame:
    """Adds ``_bucket`` and ``_core``; rows within ``lookback_us`` of the next bucket
    are repeated there with ``_core = false``."""
    if lookback_us > bucket_us:
        raise ValueError("bucket must be at least as long as the look-back")
    t = micros(ts)
    own = F.floor(t / F.lit(bucket_us))
    reach = F.floor((t + F.lit(lookback_us)) / F.lit(bucket_us))
    return (
        df.withColumn("_own", own)
        .withColumn("_bucket", F.explode(F.sequence(own, reach)))
        .withColumn("_core", F.col("_bucket") == F.col("_own"))
        .drop("_own")
    )


def margin_window(key: str, ts: str):
    """Window over one ``(key, bucket)`` partition ordered by time in microseconds."""
    return Window.partitionBy(key, "_bucket").orderBy(micros(ts))


def keep_core(df: DataFrame) -> DataFrame:
    return df.where(F.col("_core")).drop("_bucket", "_core")


def exact_lag(col: str, offset_us: int, w) -> Column:
    """Value of ``col`` at exactly ``ts - offset``; NULL when no row has that time."""
    return F.max(col).over(w.rangeBetween(-offset_us, -offset_us))


def trailing_mean(col: str, width_us: int, w) -> Column:
    """Mean of non-NULL ``col`` over ``(ts - width, ts]``.

    Sums and counts of the width are those up to the row less those up to its start, so
    the work for a row doesn't grow with the width.  Values are summed as decimals, which
    makes the difference exact and the mean independent of the order of a partition's rows.
    """

    def within(total: Column) -> Column:
        upto = lambda end: F.coalesce(total.over(w.rangeBetween(Window.unboundedPreceding, end)), F.lit(0))
        return upto(0) - upto(-width_us)

    total = within(F.sum(F.col(col).cast("decimal(24,9)")))
    return F.try_divide(total.cast("double"), within(F.count(col)).cast("double"))


# --------------------------------------------------------- row-offset look-ups


def with_row_index(
    df: DataFrame, key: str, ts: str, bucket_us: int = DEFAULT_BUCKET_US, name: str = "row_index"
) -> DataFrame:
    """Adds the 0-based position of each row in its series, in ``ts`` order.

    ``ts`` must be unique within a series.  Bucket row counts are prefix-summed
    per series (a table of one row per bucket), then added to the row number
    inside each ``(key, bucket)`` partition.
    """
    bucketed = df.withColumn("_b", F.floor(micros(ts) / F.lit(bucket_us)))
    counts = bucketed.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        key,
        "_b",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_off"),
    )
    numbered = bucketed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(key, "_b").orderBy(micros(ts)))
    )
    return (
        numbered.join(offsets, [key, "_b"])
        .withColumn(name, (F.col("_off") + F.col("_rn") - 1).cast("long"))
        .drop("_b", "_rn", "_off")
    )


def with_row_margin(
    df: DataFrame, key: str, index: str, max_offset: int, chunk_rows: int | None = None
) -> DataFrame:
    """Adds ``_chunk`` and ``_core``; the first ``max_offset`` rows of a chunk are
    repeated at the end of the previous chunk as margin rows, for look-aheads."""
    chunk_rows = chunk_rows or DEFAULT_CHUNK_ROWS
    if max_offset > chunk_rows:
        raise ValueError("chunk must hold at least max_offset rows")
    i = F.col(index)
    own = F.floor(i / F.lit(chunk_rows))
    first = F.floor(F.greatest(i - F.lit(max_offset), F.lit(0)) / F.lit(chunk_rows))
    return (
        df.withColumn("_own", own)
        .withColumn("_chunk", F.explode(F.sequence(first, own)))
        .withColumn("_core", F.col("_chunk") == F.col("_own"))
        .drop("_own")
    )


def chunk_window(key: str, index: str):
    return Window.partitionBy(key, "_chunk").orderBy(index)


def keep_core_chunk(df: DataFrame) -> DataFrame:
    return df.where(F.col("_core")).drop("_chunk", "_core")


# --------------------------------------------------------- as-of and fills


def carry_forward(cols: list[str], w) -> list[Column]:
    """Each column's latest non-NULL value at or before the row."""
    frame = w.rowsBetween(Window.unboundedPreceding, 0)
    return [F.last(c, ignorenulls=True).over(frame).alias(c) for c in cols]


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    ts: str,
    value_cols: list[str],
    bucket_us: int = HOUR_US,
) -> DataFrame:
    """Left backward as-of join, column by column, with no tolerance.

    Every left row gets, for each value column, the value of the right row with
    the greatest ``ts`` at or before its own among right rows where that column
    is not NULL.  ``right`` must be unique on ``(key, ts)``.

    The right side is filled forward once per series (its size is bounded by the
    hours in the series, not by the readings).  Each filled row but the last
    becomes the interval up to the next right row, exploded to the hour buckets
    it covers; left rows join those on ``(key, bucket)`` with a range condition
    matching at most one interval.  Left rows at or after a series' last right
    row take that row instead, from a table of one row per series.  The left
    side is read once.
    """
    w = Window.partitionBy(key).orderBy(ts)
    filled = right.select(key, ts, *carry_forward(value_cols, w)).withColumn("_next", F.lead(ts).over(w))
    b0 = F.floor(micros(ts) / F.lit(bucket_us))
    b1 = F.floor((micros("_next") - F.lit(1)) / F.lit(bucket_us))
    spans = filled.where(F.col("_next").isNotNull()).select(
        F.col(key).alias("_rk"),
        F.explode(F.sequence(b0, b1)).alias("_rb"),
        F.col(ts).alias("_rts"),
        F.col("_next").alias("_rnext"),
        *[F.col(c).alias(f"_s_{c}") for c in value_cols],
    )
    last = filled.where(F.col("_next").isNull()).select(
        F.col(key).alias("_lk"), F.col(ts).alias("_lts"), *[F.col(c).alias(f"_l_{c}") for c in value_cols]
    )
    probe = left.withColumn("_lb", F.floor(micros(ts) / F.lit(bucket_us)))
    cond = (
        (probe[key] == spans["_rk"])
        & (probe["_lb"] == spans["_rb"])
        & (spans["_rts"] <= probe[ts])
        & (probe[ts] < spans["_rnext"])
    )
    joined = probe.join(spans, cond, "left").join(last, probe[key] == last["_lk"], "left")
    after_last = F.col("_lts").isNotNull() & (F.col(ts) >= F.col("_lts"))
    out = joined.select(
        *[F.col(c) for c in left.columns],
        *[F.when(after_last, F.col(f"_l_{c}")).otherwise(F.col(f"_s_{c}")).alias(c) for c in value_cols],
    )
    return out


def latest_values(df: DataFrame, key: str, ts: str, value_cols: list[str], ts_alias: str) -> DataFrame:
    """One row per key: the greatest ``ts`` and each column's latest non-NULL value.

    A single aggregation; the row can mix values of different ages.
    """
    aggs = [F.max(ts).alias(ts_alias)] + [
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col(ts))).alias(c) for c in value_cols
    ]
    return df.groupBy(key).agg(*aggs)


def runs(df: DataFrame, key: str, ts: str, value: str, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Maximal runs of consecutive rows (in ``ts`` order) with an equal ``value``.

    Returns ``key, run_start, run_end, value, rows``.  A run ends wherever the
    next row's value differs (NULL counts as a value of its own) or the series
    ends; the look-ahead runs over ``(key, index chunk)`` partitions with a
    one-row margin.  Each row's run number is the count of run ends before it,
    from per-bucket sums prefix-summed over buckets, so no window spans a whole
    series.
    """
    indexed = with_row_index(df.select(key, ts, value), key, ts, bucket_us)
    m = with_row_margin(indexed, key, "row_index", 1)
    w = chunk_window(key, "row_index")
    ends = F.lead("row_index", 1).over(w).isNull() | ~F.lead(value, 1).over(w).eqNullSafe(F.col(value))
    flagged = keep_core_chunk(
        m.select(key, ts, value, "row_index", ends.cast("int").alias("_end"), "_chunk", "_core")
    )
    bucketed = flagged.withColumn("_b", F.floor(micros(ts) / F.lit(bucket_us)))
    per_bucket = bucketed.groupBy(key, "_b").agg(F.sum("_end").alias("_s"))
    offsets = per_bucket.select(
        key,
        "_b",
        F.coalesce(
            F.sum("_s").over(Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    ends_before = F.coalesce(
        F.sum("_end").over(Window.partitionBy(key, "_b").orderBy(micros(ts)).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    numbered = bucketed.withColumn("_within", ends_before).join(offsets, [key, "_b"])
    run_id = F.col("_off") + F.col("_within")
    return (
        numbered.withColumn("_run", run_id)
        .groupBy(key, "_run")
        .agg(
            F.min(ts).alias("run_start"),
            F.max(ts).alias("run_end"),
            F.first(value).alias(value),
            F.count(F.lit(1)).alias("rows"),
        )
        .drop("_run")
    )
