"""Keeping the stored condition history up to date as readings land late or are revised.

A new reading changes the row of its own site and time, and the row exactly one hour
later, whose stability is judged against it.  So a run finds the cells whose readings
landed between two times, widens them by that reach, rates only those as known at either
time, and replaces the days of the stored history on which a rating changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast import session
from gaugecast.operators import labels
from gaugecast.plans.inputs import Inputs
from gaugecast.sources import readings

DEFAULT_SINCE = "2025-12-31 00:00:00"
REACH = "INTERVAL 1 HOUR"  # how far back a rating looks
MAX_SPANS = 50

RATED = ["site_id", "ts", *labels.LABEL_COLUMNS]
RATED_SCHEMA = (
    "site_id bigint, ts timestamp, score_water_temp double, score_discharge double, score_stability double, "
    "score_dissolved_oxygen double, score_turbidity double, composite_score double, condition string, day date"
)


def rated(inp: Inputs, at: str, cells: DataFrame | None = None) -> DataFrame:
    """Every row's scores and condition from the readings received by ``at``.

    With ``cells`` (``site_id, ts``), only readings of those cells are looked at.
    """
    known = readings.known_as_of(inp.readings, at)
    if cells is not None:
        known = known.where(in_spans(F.col("ts"), day_spans(cells))).join(cells, ["site_id", "ts"], "left_semi")
    return Inputs(inp.spark, inp.data_dir, known).labelled_features.select(*RATED)


def day_spans(cells: DataFrame, most: int = MAX_SPANS) -> list[tuple[dt.date, dt.date]]:
    """The days of some cells as at most ``most`` spans, so that one late row doesn't widen the scan to all days between."""
    days = sorted(r[0] for r in cells.select(F.to_date("ts")).distinct().collect())  # one value a day
    gaps = sorted(((b - a).days, k) for k, (a, b) in enumerate(zip(days, days[1:])) if (b - a).days > 1)
    cuts = sorted(k for _, k in gaps[-(most - 1) :])
    return [(days[a], days[b]) for a, b in zip([0, *(k + 1 for k in cuts)], [*cuts, len(days) - 1])] if days else []


def in_spans(ts: Column, spans: list[tuple[dt.date, dt.date]]) -> Column:
    found = F.lit(False)
    for first, last in spans:
        start, end = (F.lit(str(d)).cast("timestamp") for d in (first, last + dt.timedelta(days=1)))
        found = found | ((ts >= start) & (ts < end))
    return found


def _moved(cells: DataFrame, *hours: int) -> DataFrame:
    """The cells at each distance of ``hours`` times the reach from the given ones."""
    return cells.select("site_id", F.explode(F.array(*(F.col("ts") + F.expr(REACH) * h for h in hours))).alias("ts")).distinct()


def changes(inp: Inputs, since: str, until: str) -> DataFrame:
    """Rows whose scores or condition differ between what was known at two times.

    Returns ``site_id, ts, old, new``; a side is NULL where it has no such row.
    """
    spark = inp.spark
    lo, hi = (F.lit(t).cast("timestamp") for t in (since, until))
    landed = (F.col("received_at") > F.least(lo, hi)) & (F.col("received_at") <= F.greatest(lo, hi))
    folder = session.run_folder(spark, "changed-cells")
    inp.readings.where(landed).select("site_id", "ts").distinct().write.parquet(folder)
    touched = spark.read.schema("site_id bigint, ts timestamp").parquet(folder)

    around, affected = _moved(touched, -1, 0, 1), _moved(touched, 0, 1)
    sides = [
        rated(inp, at, around).join(affected, ["site_id", "ts"], "left_semi").select("site_id", "ts", F.struct(*labels.LABEL_COLUMNS).alias(side))
        for at, side in ((since, "old"), (until, "new"))
    ]
    return sides[0].join(sides[1], ["site_id", "ts"], "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))


class ConditionStore:
    """Rated rows stored by day, and the time up to which received readings are in them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def as_of(self) -> str | None:
        if not session.table_exists(self.spark, f"{self.path}/as_of"):
            return None
        return self.spark.read.text(f"{self.path}/as_of").first()[0]

    def _stamp(self, at: str) -> None:
        self.spark.createDataFrame([(at,)], "value string").coalesce(1).write.mode("overwrite").text(f"{self.path}/as_of")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(RATED_SCHEMA).parquet(f"{self.path}/rows")

    def rows(self) -> DataFrame:
        return self._stored().select(*RATED)

    def build(self, inp: Inputs, at: str) -> None:
        full = rated(inp, at).withColumn("day", F.to_date("ts"))
        full.repartition("day").write.mode("overwrite").partitionBy("day").parquet(f"{self.path}/rows")
        self._stamp(at)

    def advance(self, inp: Inputs, until: str) -> DataFrame:
        """Brings the rows to what was known at ``until`` and returns the changes.

        A run that broke off can be repeated: changes come from the readings, and days are
        written whole.
        """
        folder = session.run_folder(self.spark, "condition-changes")
        found = changes(inp, self.as_of(), until)
        found.write.parquet(folder)
        found = self.spark.read.schema(found.schema).parquet(folder)
        days = found.select(F.to_date("ts").alias("day")).distinct()
        touched = {r[0] for r in days.collect()}  # one value a day
        if touched:
            kept = self._stored().join(F.broadcast(days), "day", "left_semi").join(found, ["site_id", "ts"], "left_anti")
            new = found.where("new is not null").select("site_id", "ts", "new.*", F.to_date("ts").alias("day"))
            session.replace_partitions(self.spark, kept.unionByName(new), f"{self.path}/rows", "day", sort_by=("site_id", "ts"), values=touched)
        self._stamp(until)
        return found


def revise_conditions(
    spark: SparkSession, data_dir: str, since: str = DEFAULT_SINCE, until: str | None = None, store: str | None = None
) -> DataFrame:
    """Updates the stored history from what was known at ``since`` to ``until``, and reports changed ratings.

    ``until`` is by default the latest time at which a reading was received.  ``store`` holds
    the history between runs: it is built where there is none, and first brought to
    ``since`` where it stands at another time.  Returns rows that were added or removed, or
    whose composite score or condition changed.
    """
    inp = Inputs(spark, data_dir)
    until = until or inp.readings.agg(F.date_format(F.max("received_at"), session.TIME_FORMAT)).first()[0] or since
    history = ConditionStore(inp.spark, store or session.run_folder(spark, "conditions"))
    if history.as_of() is None:
        history.build(inp, since)
    elif history.as_of() != since:
        history.advance(inp, since)
    found = history.advance(inp, until)
    kind = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    same = F.col("old.composite_score").eqNullSafe(F.col("new.composite_score")) & F.col("old.condition").eqNullSafe(F.col("new.condition"))
    return found.where(F.col("old").isNull() | F.col("new").isNull() | ~same).select(
        "site_id",
        "ts",
        kind.alias("change"),
        F.col("old.composite_score").alias("old_score"),
        F.col("old.condition").alias("old_condition"),
        F.col("new.composite_score").alias("new_score"),
        F.col("new.condition").alias("new_condition"),
    )
