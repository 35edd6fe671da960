"""Per-site three-class condition models on MLlib gradient-boosted trees.

MLlib's boosted trees are binary, so each site's model is one-vs-rest: one
boosted-tree model per class, trained with the balanced class weights.  The
three margins become probabilities by normalising each class's logistic
score, so they are in [0, 1] and sum to 1.

Missing numeric inputs map to a sentinel below every real value, so a tree
routes them together with the low side of a split.  ``season`` and
``time_of_day`` are marked categorical in the feature vector's metadata, with
one extra level for missing or unseen values.  :func:`fit` trains one such model;
:mod:`gaugecast.ml.boosting` trains those of many sites together.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, OneVsRest, OneVsRestModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.functions import rubric
from gaugecast.functions.numeric import argmax_first
from gaugecast.ml import spec as model_spec

MISSING_VALUE = -1.0e9
CATEGORY_LEVELS = 4  # at most four seasons and four times of day
MISSING_LEVEL = float(CATEGORY_LEVELS)
CATEGORY_POSITIONS = [model_spec.FEATURES["tailwater"].index(c) for c in model_spec.CATEGORY_COLUMNS]

DEFAULT_PARAMS = {"maxIter": 20, "maxDepth": 5, "stepSize": 0.1, "seed": 17}


def vector_metadata(names: list[str]) -> dict:
    numeric, nominal = [], []
    for i, name in enumerate(names):
        if i in CATEGORY_POSITIONS:
            nominal.append({"idx": i, "name": name, "num_vals": CATEGORY_LEVELS + 1})
        else:
            numeric.append({"idx": i, "name": name})
    return {"ml_attr": {"attrs": {"numeric": numeric, "nominal": nominal}, "num_attrs": len(names)}}


LABEL_METADATA = {"ml_attr": {"type": "nominal", "name": "label", "num_vals": len(rubric.CONDITIONS)}}


def input_names(include_hours_ahead: bool) -> list[str]:
    """Generic slot names; the per-site feature order lives in the site's spec."""
    base = [f"f{i}" for i in range(model_spec.N_FEATURES)]
    return base + ([model_spec.HOURS_AHEAD] if include_hours_ahead else [])


def input_array(rows: DataFrame, include_hours_ahead: bool, without: Column | None = None) -> Column:
    """The spec-ordered inputs as an array, missing values filled.

    ``without`` is the position of an input to treat as missing, or NULL for none.
    """
    arr = model_spec.feature_vector(rows, include_hours_ahead)
    cats = [F.lit(p) for p in CATEGORY_POSITIONS]

    def fill(x: Column, i: Column) -> Column:
        v = F.nanvl(x, F.lit(None).cast("double"))
        if without is not None:
            v = F.when(~without.eqNullSafe(i), v)
        return F.when(i.isin(*cats), F.coalesce(v, F.lit(MISSING_LEVEL))).otherwise(
            F.coalesce(v, F.lit(MISSING_VALUE))
        )

    return F.transform(arr, fill)


def with_vector(rows: DataFrame, include_hours_ahead: bool) -> DataFrame:
    """Adds ``features``: the spec-ordered inputs as a vector, missing values filled."""
    out = rows.withColumn("features", array_to_vector(input_array(rows, include_hours_ahead)))
    return out.withMetadata("features", vector_metadata(input_names(include_hours_ahead)))


def with_label_metadata(rows: DataFrame) -> DataFrame:
    return rows.withColumn("label", F.col("label").cast("double")).withMetadata("label", LABEL_METADATA)


def estimator(params: dict | None = None) -> OneVsRest:
    p = dict(DEFAULT_PARAMS, **(params or {}))
    gbt = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", **p)
    return OneVsRest(
        classifier=gbt, featuresCol="features", labelCol="label", weightCol="weight", parallelism=3
    )


def fit(train_rows: DataFrame, params: dict | None = None) -> OneVsRestModel:
    return estimator(params).fit(with_label_metadata(train_rows))


def probabilities(model: OneVsRestModel, rows: DataFrame) -> DataFrame:
    """Adds ``p_poor, p_fair, p_good`` (unrounded) and ``prediction`` (0, 1, 2, ties low)."""
    scored = model.transform(rows)
    return with_probabilities(scored.select(*rows.columns, vector_to_array(F.col("rawPrediction")).alias("margins")))


def with_probabilities(scored: DataFrame) -> DataFrame:
    """Probabilities and prediction in place of ``margins``, which has one number a class.

    Classes above the largest label seen in training have no trees and get probability 0.
    """
    kept, names = [c for c in scored.columns if c != "margins"], [f"p_{c.lower()}" for c in rubric.CONDITIONS]
    margins = [F.get("margins", F.lit(i)) for i in range(len(names))]
    logistic = [F.coalesce(F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * m)), F.lit(0.0)).alias(p) for p, m in zip(names, margins)]
    total = sum((F.col(p) for p in names[1:]), F.col(names[0]))
    out = scored.select(*kept, *logistic).withColumn("_total", total)
    out = out.select(*kept, *(F.coalesce(F.try_divide(p, "_total"), F.lit(0.0)).alias(p) for p in names))
    best = argmax_first([F.col("p_poor"), F.col("p_fair"), F.col("p_good")])
    return out.withColumn("prediction", (best - 1).cast("int"))


def importances(model: OneVsRestModel) -> list[float]:
    """Mean over the three class models of each input's normalised importance."""
    per_class = [m.featureImportances.toArray() for m in model.models]
    n = len(per_class[0])
    return [float(sum(v[i] for v in per_class) / len(per_class)) for i in range(n)]
