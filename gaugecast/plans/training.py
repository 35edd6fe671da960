"""Training-set jobs: class labels, 48-hour horizons, time split, weights, specs,
model inputs, and metrics of the persistence forecast that models must beat.

Every function takes ``(spark, data_dir, ...)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugecast import session
from gaugecast.functions import rubric
from gaugecast.ml import metrics
from gaugecast.ml import models as M
from gaugecast.ml import spec as model_spec
from gaugecast.ml.spec import DEFAULT_TEST_START
from gaugecast.operators import horizons
from gaugecast.plans.inputs import Inputs

# ------------------------------------------------------------------ building blocks


def labelled_with_class(inp: Inputs) -> DataFrame:
    return inp.labelled.withColumn("label", rubric.encode_condition(F.col("condition")))


def horizon_rows(inp: Inputs, carry: list[str] | None = None, hours: list[int] | None = None) -> DataFrame:
    """Horizon rows with ``carry`` columns of the source row (keys always included)."""
    keep = ["site_id", "ts"] + [c for c in (carry or []) if c not in ("site_id", "ts")]
    rows = horizons.indexed(labelled_with_class(inp))
    return horizons.expand(rows, keep, hours=hours)


def sites_with_rubric(inp: Inputs) -> DataFrame:
    """Sites that have labelled rows, with their normalised rubric."""
    present = inp.labelled.select("site_id").distinct()
    return present.join(inp.site_info.select("site_id", "rubric"), "site_id")


def spec_frame(inp: Inputs, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    rubrics = inp.site_info.select("site_id", "rubric")
    return model_spec.feature_spec(inp.labelled, rubrics, test_start)


def with_spec(rows: DataFrame, spec: DataFrame, rubrics: DataFrame) -> DataFrame:
    """Attach each site's rubric and frozen category levels (one small row per site)."""
    levels = spec.select("site_id", "season_levels", "time_of_day_levels")
    return rows.join(levels, "site_id").join(rubrics, "site_id")


def persistence_rows(inp: Inputs, test_start: str, hours: list[int] | None = None) -> DataFrame:
    """Test horizon rows predicted by persistence: each row's own class as ``prediction``."""
    labelled = labelled_with_class(inp).withColumn("prediction", F.col("label"))
    rows = horizons.expand(horizons.indexed(labelled), ["site_id", "ts", "prediction"], hours=hours)
    return rows.where(horizons.split_of(F.col("ts"), test_start) == "test")


# ------------------------------------------------------------------ dataset jobs


def encode_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_with_class(Inputs(spark, data_dir)).select("site_id", "ts", "label")


def horizon_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return horizon_rows(Inputs(spark, data_dir)).select("site_id", "ts", "hours_ahead", "label", "target_ts")


def time_split(spark: SparkSession, data_dir: str, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    rows = horizon_rows(Inputs(spark, data_dir))
    return rows.select("site_id", "ts", "hours_ahead", horizons.split_of(F.col("ts"), test_start).alias("split"))


def class_weights(train_rows: DataFrame) -> DataFrame:
    """``site_id, label, rows, weight`` with weight = n / (k * rows) per site."""
    per = train_rows.groupBy("site_id", "label").agg(F.count(F.lit(1)).alias("rows"))
    site = Window.partitionBy("site_id")
    n = F.sum("rows").over(site)
    k = F.count(F.lit(1)).over(site)
    return per.withColumn("weight", n.cast("double") / (k * F.col("rows")).cast("double"))


def balanced_weights(spark: SparkSession, data_dir: str, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    rows = horizon_rows(Inputs(spark, data_dir))
    train = rows.where(horizons.split_of(F.col("ts"), test_start) == "train")
    return class_weights(train).select("site_id", "label", "rows", "weight")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_spec.select_features(sites_with_rubric(Inputs(spark, data_dir)))


def model_folder(
    inp: Inputs,
    test_start: str = DEFAULT_TEST_START,
    hours: list[int] | None = None,
    include_hours_ahead: bool = True,
    name: str = "models",
    params: dict | None = None,
) -> str:
    """Where the models of one state of the data and one set of parameters are saved, with their specs."""
    settings = sorted(dict(M.DEFAULT_PARAMS, **(params or {})).items())
    return session.stable_folder(inp.spark, name, f"{inp.data_dir}|{inp.fingerprint()}|{test_start}|{hours}|{include_hours_ahead}|{settings}")


def feature_spec(
    spark: SparkSession, data_dir: str, test_start: str = DEFAULT_TEST_START, target: str | None = None
) -> DataFrame:
    """Per-site spec, also written as JSON beside the sites' models, or under ``target``."""
    inp = Inputs(spark, data_dir)
    root = target or model_folder(inp, test_start)
    write_specs(spec_frame(inp, test_start), root)
    return read_specs(inp.spark, root)


def write_specs(spec: DataFrame, root: str) -> None:
    spec.write.mode("overwrite").partitionBy("site_id").json(f"{root}/spec")


def read_specs(spark: SparkSession, root: str) -> DataFrame:
    cols = [f.strip().split(" ")[0] for f in model_spec.SPEC_SCHEMA.split(",")]
    return spark.read.schema(model_spec.SPEC_SCHEMA).json(f"{root}/spec").select(*cols)


def prepare_features(spark: SparkSession, data_dir: str, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    inp = Inputs(spark, data_dir)
    rows = with_spec(inp.labelled, spec_frame(inp, test_start), inp.site_info.select("site_id", "rubric"))
    return rows.select("site_id", "ts", model_spec.feature_vector(rows).alias("features"))


# ------------------------------------------------------------------ persistence metrics


def accuracy(spark: SparkSession, data_dir: str, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    return metrics.accuracy(persistence_rows(Inputs(spark, data_dir), test_start))


def macro_f1(spark: SparkSession, data_dir: str, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    return metrics.macro_f1(persistence_rows(Inputs(spark, data_dir), test_start))


def confusion_matrix(spark: SparkSession, data_dir: str, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    return metrics.confusion_matrix(persistence_rows(Inputs(spark, data_dir), test_start))


def accuracy_by_horizon(spark: SparkSession, data_dir: str, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    rows = persistence_rows(Inputs(spark, data_dir), test_start, list(metrics.REPORTED_HORIZONS))
    return metrics.accuracy_by_horizon(rows).select(
        "site_id", "hours_ahead", "rows", "accuracy"
    )


# ------------------------------------------------------------------ run report


def row_counts(spark: SparkSession, data_dir: str, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    """Rows per site at each stage, counted without materialising the horizon rows.

    A labelled row at index ``i`` of a site with ``n`` rows yields
    ``min(48, (n - 1 - i) div 4)`` horizon rows, so horizon, train and test
    counts are sums over the labelled rows.
    """
    inp = Inputs(spark, data_dir)
    sites = inp.sites.select("site_id").unionByName(inp.readings.select("site_id")).distinct()
    usable = inp.usable.groupBy("site_id").agg(F.count(F.lit(1)).alias("usable_readings"))
    grid = inp.grid.groupBy("site_id").agg(F.count(F.lit(1)).alias("grid_rows"))
    idx = horizons.indexed(inp.labelled.select("site_id", "ts"))
    sizes = idx.groupBy("site_id").agg(F.count(F.lit(1)).alias("_n"))
    k = horizons.horizons_per_row(F.col("row_index"), F.col("_n"))
    is_test = horizons.split_of(F.col("ts"), test_start) == "test"
    labelled = idx.join(sizes, "site_id").groupBy("site_id").agg(
        F.count(F.lit(1)).alias("labelled_rows"),
        F.sum(k).alias("horizon_rows"),
        F.sum(F.when(~is_test, k)).alias("train_rows"),
        F.sum(F.when(is_test, k)).alias("test_rows"),
    )
    counts = ["usable_readings", "grid_rows", "labelled_rows", "horizon_rows", "train_rows", "test_rows"]
    out = sites.join(usable, "site_id", "left").join(grid, "site_id", "left").join(labelled, "site_id", "left")
    return out.select("site_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
