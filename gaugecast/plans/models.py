"""Model jobs: train, evaluate, save and reload per-site condition models and use
them for holdout and live predictions.

Model inputs are built once by Spark and written partitioned by site and
split, the hours ahead of a row together.  The models of all sites are then
fitted at once, each tree level in one distributed job.  Models,
specs, holdout predictions, metrics and importances are stored together under
one model folder in the shared checkpoint root, keyed by the state of the input files
and the training parameters.  Later jobs reuse the saved models, also from another
session, until the data changes.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugecast import session
from gaugecast.functions import rubric
from gaugecast.ml import boosting, metrics
from gaugecast.ml import models as M
from gaugecast.ml import spec as model_spec
from gaugecast.ml.spec import DEFAULT_TEST_START
from gaugecast.ml.trees import SiteModel, importances, margins, saved_trees
from gaugecast.operators import features as feat
from gaugecast.operators import horizons
from gaugecast.plans import training
from gaugecast.plans.inputs import Inputs
from gaugecast.sources.catalog import SENSOR_COLUMNS
from gaugecast.sources.weather import WEATHER_COLUMNS

INPUT_COLUMNS = ["site_id", "ts"] + SENSOR_COLUMNS + WEATHER_COLUMNS + feat.FEATURE_COLUMNS
STORED_SCHEMA = (
    "ts timestamp, inputs array<double>, ahead array<struct<hours_ahead:int,label:int,target_ts:timestamp,more:array<double>>>, "
    "site_id long, split string"
)
HOLDOUT_SCHEMA = (
    "site_id bigint, ts timestamp, hours_ahead int, label int, prediction int, "
    "p_poor double, p_fair double, p_good double"
)
SUMMARY_SCHEMA = (
    "site_id bigint, train_rows bigint, test_rows bigint, n_classes_trained int, accuracy double, macro_f1 double"
)
TOP_FEATURES = 10


class ModelSet:
    """Where one family of per-site models lives and how its inputs are built."""

    added_inputs: list[str] = []  # inputs after those of every model, see ``with_features``

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        test_start: str = DEFAULT_TEST_START,
        hours: list[int] | None = None,
        include_hours_ahead: bool = True,
        name: str = "models",
        params: dict | None = None,
        long_record: bool = False,
    ):
        self.spark = session.prepare(spark)
        self.data_dir = data_dir
        self.test_start = test_start
        self.hours = hours
        self.include_hours_ahead = include_hours_ahead
        self.params = dict(M.DEFAULT_PARAMS, **(params or {}))
        self.name = name
        self.long_record = long_record

    @cached_property
    def root(self) -> str:
        return training.model_folder(self.inputs(), self.test_start, self.hours, self.include_hours_ahead, self.name, self.params)

    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.data_dir, long_record=self.long_record)

    # ---------------------------------------------------------------- paths

    def path(self, part: str) -> str:
        return f"{self.root}/{part}"

    def complete(self) -> bool:
        return session.table_exists(self.spark, self.path("summary"))

    def load(self, site_id: int) -> SiteModel:
        return SiteModel(self.trees().where(F.col("site_id") == site_id))

    def trees(self) -> DataFrame:
        return saved_trees(self.spark, self.path("model"))

    # ---------------------------------------------------------------- inputs

    def stored_rows(self) -> DataFrame:
        """One row a labelled row, its hours ahead as the array ``ahead``."""
        return self.spark.read.schema(STORED_SCHEMA).parquet(self.path("inputs"))

    def stored_inputs(self) -> DataFrame:
        """One row an hour ahead, with the model's inputs as a vector."""
        each = self.stored_rows().select("site_id", "split", "ts", "inputs", F.explode("ahead").alias("a"))
        hours = [F.array(F.col("a.hours_ahead").cast("double"))] if self.include_hours_ahead else []
        features = array_to_vector(F.concat("inputs", *hours, F.coalesce("a.more", F.array().cast("array<double>")))).alias("features")
        df = each.select("site_id", "split", "ts", "a.hours_ahead", "a.label", "a.target_ts", features)
        names = M.input_names(self.include_hours_ahead) + self.added_inputs
        return df.withMetadata("features", M.vector_metadata(names))

    def eligible_sites(self, inp: Inputs) -> DataFrame:
        """Sites with at least one training and one test row, from row positions alone.

        A labelled row yields horizon rows when the row ``4 * h`` places later
        exists for the smallest wanted ``h``; no expansion is needed to tell.
        """
        idx = horizons.indexed(inp.labelled.select("site_id", "ts"))
        sizes = idx.groupBy("site_id").agg(F.count(F.lit(1)).alias("_n"))
        first_h = min(self.hours) if self.hours else 1
        has_target = F.col("row_index") + F.lit(horizons.ROWS_PER_HOUR * first_h) <= F.col("_n") - 1
        is_test = horizons.split_of(F.col("ts"), self.test_start) == "test"
        per_site = idx.join(sizes, "site_id").groupBy("site_id").agg(
            F.count(F.when(has_target & ~is_test, 1)).alias("_train"),
            F.count(F.when(has_target & is_test, 1)).alias("_test"),
        )
        return per_site.where((F.col("_train") > 0) & (F.col("_test") > 0)).select("site_id")

    def build_inputs(self, inp: Inputs) -> None:
        history = session.run_folder(self.spark, "labelled-history")
        inp.labelled.write.parquet(history)
        inp.labelled = self.spark.read.schema(inp.labelled.schema).parquet(history)
        labelled = training.labelled_with_class(inp).join(self.eligible_sites(inp), "site_id", "left_semi")
        rows = horizons.together(horizons.indexed(labelled), INPUT_COLUMNS, self.hours)
        spec = training.spec_frame(inp, self.test_start)
        rows = training.with_spec(rows, spec, inp.site_info.select("site_id", "rubric"))
        rows = rows.withColumn("inputs", M.input_array(rows, include_hours_ahead=False))
        out = self.with_hourly_inputs(rows).select(
            "site_id", horizons.split_of(F.col("ts"), self.test_start).alias("split"), "ts", "inputs", "ahead"
        )
        out.repartition("site_id", "split", F.date_trunc("month", "ts")).sortWithinPartitions("site_id", "split", "ts").write.mode(
            "overwrite"
        ).partitionBy("site_id", "split").parquet(self.path("inputs"))
        training.write_specs(self.own_spec(spec), self.root)

    def with_hourly_inputs(self, rows: DataFrame) -> DataFrame:
        """Adds ``more`` to each of the hours ahead: inputs that differ between them."""
        none = F.lit(None).cast("array<double>")
        return rows.withColumn("ahead", F.transform("ahead", lambda a: a.withField("more", none)))

    def own_spec(self, spec: DataFrame) -> DataFrame:
        """``spec`` with the horizon and inputs that these models have."""
        if self.hours:
            spec = spec.withColumn("max_horizon_hours", F.lit(max(self.hours)))
        if not self.include_hours_ahead:
            spec = spec.withColumn("feature_columns", F.array_remove("feature_columns", model_spec.HOURS_AHEAD))
            spec = spec.withColumn("hours_ahead_column", F.lit(None).cast("string"))
        return spec

    def site_stats(self) -> DataFrame:
        is_train = F.col("split") == "train"
        labels = self.stored_rows().select("site_id", "split", F.explode("ahead.label").alias("label"))
        return labels.groupBy("site_id").agg(
            F.count(F.when(is_train, 1)).alias("train_rows"),
            F.count(F.when(~is_train, 1)).alias("test_rows"),
            F.count_distinct(F.when(is_train, F.col("label"))).cast("int").alias("n_classes_trained"),
        )

    def trained_sites(self) -> list[int]:
        """Sites with a model: one row per site, so the list is catalog-sized."""
        summary = self.spark.read.schema(SUMMARY_SCHEMA).parquet(self.path("summary"))
        return [r["site_id"] for r in summary.select("site_id").collect()]

    # ---------------------------------------------------------------- training

    def choose_settings(self, sites: list[int]) -> dict[int, dict]:
        """Settings of the trees for each site that doesn't take those of the whole set."""
        return {}

    def fit_sites(self, rows: DataFrame, settings: dict[int, dict]) -> DataFrame:
        """The trees of the sites in ``settings``, fitted on ``rows`` of :meth:`stored_rows` with balanced weights."""
        classes = training.class_weights(rows.select("site_id", F.explode("ahead.label").alias("label")))
        weights = {site: [0.0] * len(rubric.CONDITIONS) for site in settings}
        for r in classes.where(F.col("site_id").isin(*settings)).collect():  # three rows a site
            weights[r["site_id"]][r["label"]] = r["weight"]
        hours = self.hours or list(range(1, horizons.MAX_HORIZON_HOURS + 1))
        layout = boosting.Layout(hours, model_spec.N_FEATURES, M.CATEGORY_POSITIONS, self.include_hours_ahead, len(self.added_inputs))
        return boosting.fit(rows, layout, weights, settings)

    def judged(self, rows: DataFrame, trees: DataFrame) -> DataFrame:
        """Probabilities and class for every hour ahead of ``rows`` of :meth:`stored_rows`."""
        packed = rows.select("site_id", "ts", "ahead", F.col("inputs").alias("features"))
        return M.with_probabilities(margins(packed, trees, F.date_trunc("week", "ts"), self.include_hours_ahead))

    def train(self, inp: Inputs | None = None) -> DataFrame:
        inp = inp or self.inputs()
        self.build_inputs(inp)
        stats = self.site_stats()
        eligible = stats.where((F.col("train_rows") > 0) & (F.col("test_rows") > 0))
        eligible.write.mode("overwrite").parquet(self.path("stats"))
        eligible = self.spark.read.schema(eligible.schema).parquet(self.path("stats"))
        sites = [r["site_id"] for r in eligible.select("site_id").collect()]
        chosen = self.choose_settings(sites)
        rows = self.stored_rows()
        trees = self.fit_sites(rows.where("split = 'train'"), {s: {**self.params, **chosen.get(s, {})} for s in sites})
        trees.repartition("site_id").write.mode("overwrite").partitionBy("site_id").parquet(self.path("model"))
        self.judged(rows.where("split = 'test'"), self.trees()).write.mode("overwrite").parquet(self.path("holdout"))

        spec = training.read_specs(self.spark, self.root).join(eligible, "site_id", "left_semi")
        names = spec.select("site_id", F.posexplode("feature_columns").alias("at", "name"))
        found = importances(self.trees()).withColumnRenamed("feature", "at")
        imp = names.join(found, ["site_id", "at"], "left").select(
            "site_id", F.col("name").alias("feature"), F.coalesce("importance", F.lit(0.0)).alias("importance")
        )
        rank = F.row_number().over(
            Window.partitionBy("site_id").orderBy(F.col("importance").desc(), F.col("feature"))
        )
        imp.select("site_id", rank.cast("int").alias("rank"), "feature", "importance").where(
            F.col("rank") <= TOP_FEATURES
        ).write.mode("overwrite").parquet(self.path("top_features"))

        holdout = self.holdout()
        metrics.confusion_matrix(holdout).write.mode("overwrite").parquet(self.path("confusion_matrix"))
        metrics.accuracy_by_horizon(holdout).write.mode("overwrite").parquet(self.path("accuracy_by_horizon"))
        acc = metrics.accuracy(holdout).drop("test_rows")
        summary = (
            eligible.join(acc, "site_id", "left")
            .join(metrics.macro_f1(holdout), "site_id", "left")
            .select("site_id", "train_rows", "test_rows", "n_classes_trained", "accuracy", "macro_f1")
        )
        summary.write.mode("overwrite").parquet(self.path("summary"))
        return self.summary()

    def ensure(self) -> ModelSet:
        if not self.complete():
            self.train()
        return self

    # ---------------------------------------------------------------- reading results

    def summary(self) -> DataFrame:
        return self.spark.read.schema(SUMMARY_SCHEMA).parquet(self.path("summary"))

    def holdout(self) -> DataFrame:
        cols = [f.strip().split(" ")[0] for f in HOLDOUT_SCHEMA.split(",")]
        if not session.path_exists(self.spark, self.path("holdout")):
            return self.spark.createDataFrame([], HOLDOUT_SCHEMA)
        return self.spark.read.schema(HOLDOUT_SCHEMA).parquet(self.path("holdout")).select(*cols)

    def top_features(self) -> DataFrame:
        return self.spark.read.schema("site_id bigint, rank int, feature string, importance double").parquet(
            self.path("top_features")
        )

    # ---------------------------------------------------------------- scoring

    def score(self, rows: DataFrame, keep: list[str], name: str, part: Column | None = None) -> DataFrame:
        """Probabilities and class for ``rows`` of every site with a model, all sites in one pass.

        ``rows`` have ``features`` as an array.  The result is stored, so that what builds on
        it doesn't score again.  ``part`` cuts a site's rows where one task can't hold them.
        """
        trees = self.trees().join(self.summary().select("site_id"), "site_id", "left_semi")
        picked = rows.select(*dict.fromkeys(["site_id", *keep, "features"]))
        scored = M.with_probabilities(margins(picked, trees, part))
        out = session.run_folder(self.spark, name)
        scored.write.parquet(out)
        return self.spark.read.schema(scored.schema).parquet(out)


# ------------------------------------------------------------------ jobs


def train_condition_models(
    spark: SparkSession, data_dir: str, test_start: str = DEFAULT_TEST_START, params: dict | None = None, long_record: bool = False
) -> DataFrame:
    """Fit, evaluate and save one model per site with training and test rows.

    ``params`` are settings of the boosted trees, such as ``maxIter`` and ``maxDepth``.
    """
    return ModelSet(spark, data_dir, test_start, params=params, long_record=long_record).train()


def train_classifier(spark: SparkSession, data_dir: str, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    """The per-site models' training report: rows, classes and holdout scores."""
    return ModelSet(spark, data_dir, test_start).ensure().summary()


def predict_holdout(spark: SparkSession, data_dir: str, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    ms = ModelSet(spark, data_dir, test_start).ensure()
    scored = ms.judged(ms.stored_rows().where("split = 'test'"), ms.trees())
    return scored.select("site_id", "ts", "hours_ahead", F.col("label").cast("int"), F.col("prediction").cast("int"))


def model_calibration(
    spark: SparkSession, data_dir: str, test_start: str = DEFAULT_TEST_START, params: dict | None = None
) -> DataFrame:
    """How often each condition came true where the models of the long record gave it a probability.

    By site, hours ahead, condition and tenth of probability, over the test rows.
    """
    ms = ModelSet(spark, data_dir, test_start, params=params, long_record=True).ensure()
    return metrics.calibration(ms.holdout())


def top_features(spark: SparkSession, data_dir: str, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    return ModelSet(spark, data_dir, test_start).ensure().top_features()


def model_roundtrip(spark: SparkSession, data_dir: str, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    """Reload each saved model and spec, save a copy, reload it, and compare predictions.

    One row per site: the test rows scored, how many predictions and
    probabilities the reloaded copy reproduced exactly, and whether the stored
    spec equals the spec rebuilt from the data.
    """
    ms = ModelSet(spark, data_dir, test_start).ensure()
    copy = session.run_folder(spark, "model-roundtrip")
    ms.trees().write.partitionBy("site_id").parquet(copy)
    # The copy's classes follow those of the saved model, so that every row meets both at once.
    n = len(rubric.CONDITIONS)
    both = ms.trees().unionByName(saved_trees(spark, copy).withColumn("class", F.col("class") + n))
    test = ms.stored_rows().where("split = 'test'").select("site_id", "ts", "ahead", F.col("inputs").alias("features"))
    scored = margins(test, both, F.date_trunc("week", "ts"))
    same = F.slice("margins", 1, F.size("margins") - n) == F.slice("margins", n + 1, n)
    checks = scored.groupBy("site_id").agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(same, 1)).alias("identical_rows"))
    stored = training.read_specs(spark, ms.root)
    rebuilt = training.spec_frame(Inputs(spark, data_dir), test_start)
    spec_cols = [c for c in stored.columns if c != "site_id"]
    spec_same = stored.alias("s").join(rebuilt.alias("r"), "site_id").select(
        "site_id",
        F.coalesce(
            F.expr(" AND ".join(f"(s.{c} <=> r.{c})" for c in spec_cols)), F.lit(False)
        ).alias("spec_matches"),
    )
    summary = ms.summary().select("site_id")
    return (
        summary.join(checks, "site_id", "left")
        .join(spec_same, "site_id", "left")
        .select(
            "site_id",
            F.coalesce("rows", F.lit(0)).alias("rows"),
            F.coalesce("identical_rows", F.lit(0)).alias("identical_rows"),
            (F.coalesce("rows", F.lit(0)) == F.coalesce("identical_rows", F.lit(0))).alias("predictions_match"),
            F.coalesce("spec_matches", F.lit(False)).alias("spec_matches"),
        )
    )


def fixed_horizon_model(spark: SparkSession, data_dir: str, test_start: str = DEFAULT_TEST_START) -> DataFrame:
    """A 24-hours-ahead-only comparison model per site, without the hours-ahead input."""
    ms = ModelSet(spark, data_dir, test_start, hours=[24], include_hours_ahead=False, name="models-24h")
    return ms.train().select("site_id", "train_rows", "test_rows", "accuracy")

