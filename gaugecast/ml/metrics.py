"""Per-site classification metrics over ``site_id, label, prediction`` rows.

All metrics are grouped aggregates: the confusion counts are built once per
site and class pair (partial aggregation before the shuffle), and F1 and
accuracy are derived from those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.functions import rubric

CLASSES = (0, 1, 2)
REPORTED_HORIZONS = (1, 6, 12, 24, 48)
BINS = 10


def accuracy(rows: DataFrame, keys: list[str] | None = None, count_name: str = "test_rows") -> DataFrame:
    keys = keys or ["site_id"]
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def confusion_matrix(rows: DataFrame) -> DataFrame:
    """Nine rows per site, one per (actual, predicted) class pair, zero-filled."""
    counts = rows.groupBy("site_id", F.col("label").alias("actual"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    cells = rows.select("site_id").distinct().select(
        "site_id",
        F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("actual"),
    ).select("site_id", "actual", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("predicted"))
    return (
        cells.join(counts, ["site_id", "actual", "predicted"], "left")
        .select(
            "site_id",
            F.col("actual").cast("int").alias("actual"),
            F.col("predicted").cast("int").alias("predicted"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        )
    )


def macro_f1(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Plain mean over classes seen among a site's labels or predictions of 2tp / (2tp + fp + fn)."""
    keys = keys or ["site_id"]
    per_class = rows.select(
        *keys, F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("c"), "label", "prediction"
    ).groupBy(*keys, "c").agg(
        F.count(F.when((F.col("label") == F.col("c")) & (F.col("prediction") == F.col("c")), 1)).alias("tp"),
        F.count(F.when((F.col("label") != F.col("c")) & (F.col("prediction") == F.col("c")), 1)).alias("fp"),
        F.count(F.when((F.col("label") == F.col("c")) & (F.col("prediction") != F.col("c")), 1)).alias("fn"),
    )
    seen = per_class.where(F.col("tp") + F.col("fp") + F.col("fn") > 0)
    f1 = (2.0 * F.col("tp")) / (2.0 * F.col("tp") + F.col("fp") + F.col("fn"))
    return seen.groupBy(*keys).agg(F.avg(f1).alias("macro_f1"))


def accuracy_by_horizon(rows: DataFrame, horizons: tuple[int, ...] = REPORTED_HORIZONS) -> DataFrame:
    picked = rows.where(F.col("hours_ahead").isin(*horizons))
    return accuracy(picked, ["site_id", "hours_ahead"], count_name="rows")


def calibration(rows: DataFrame) -> DataFrame:
    """Predicted probabilities against what came true, in ten bins a site, horizon and condition.

    ``rows`` have ``p_poor, p_fair, p_good`` and the class that came true as ``label``.  Bin
    ``b`` holds probabilities from ``b / 10`` up to the next bin's, and the last one 1 too.
    Empty bins are kept, with no mean and no share.
    """
    keys = ["site_id", "hours_ahead", "condition"]
    each = [F.struct(F.lit(c).alias("condition"), F.col(f"p_{c.lower()}").alias("p"), (F.col("label") == i).alias("real")) for i, c in enumerate(rubric.CONDITIONS)]
    long = rows.select("site_id", "hours_ahead", F.explode(F.array(*each)).alias("v")).select("site_id", "hours_ahead", "v.*")
    reached = [(F.col("p") >= F.lit(b / BINS)).cast("int") for b in range(1, BINS)]  # exact at the edges, unlike p * 10
    binned = long.groupBy(*keys, sum(reached, F.lit(0)).alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("p").alias("mean_probability"), F.count(F.when(F.col("real"), 1)).alias("hits")
    )
    whole = binned.groupBy(*keys).agg(
        F.sum("rows").alias("test_rows"),
        F.sum("hits").alias("condition_rows"),
        F.map_from_entries(F.collect_list(F.struct("bin", F.struct("rows", "mean_probability", "hits")))).alias("bins"),
    )
    every = whole.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(BINS - 1)))).withColumn("b", F.try_element_at("bins", F.col("bin")))
    return every.select(
        *keys,
        "bin",
        F.coalesce("b.rows", F.lit(0).cast("long")).alias("rows"),
        "b.mean_probability",
        (F.col("b.hits") / F.col("b.rows")).alias("observed_share"),
        "test_rows",
        "condition_rows",
    )
