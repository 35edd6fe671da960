"""Model invariants on made-up rows with a planted signal."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.classification import OneVsRestModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from gaugecast.ml import models as M
from gaugecast.ml import spec as model_spec


@pytest.fixture(scope="module")
def planted(spark):
    """Class set by the first input; other inputs are noise; some inputs missing."""
    rng = random.Random(4)
    rows = []
    for i in range(900):
        x0 = rng.uniform(0, 30)
        label = 0 if x0 < 8 else (1 if x0 < 16 else 2)
        if label == 2 and rng.random() < 0.5:
            continue  # unbalanced classes
        vec = [x0] + [rng.uniform(-1, 1) for _ in range(model_spec.N_FEATURES)]
        vec[model_spec.FEATURES["tailwater"].index("season")] = float(rng.randrange(5))
        vec[model_spec.FEATURES["tailwater"].index("time_of_day")] = float(rng.randrange(5))
        if rng.random() < 0.05:
            vec[3] = M.MISSING_VALUE
        rows.append((i, label, 1.0, vec))
    df = spark.createDataFrame(rows, "id long, label int, weight double, f array<double>")
    df = df.withColumn("features", array_to_vector("f")).drop("f")
    return df.withMetadata("features", M.vector_metadata(M.input_names(True)))


def test_planted_signal_beats_majority(spark, planted):
    train, test = planted.where("id % 3 <> 0"), planted.where("id % 3 = 0")
    model = M.fit(train, {"maxIter": 10, "maxDepth": 3})
    scored = M.probabilities(model, test)
    rows = scored.collect()
    acc = sum(r["prediction"] == r["label"] for r in rows) / len(rows)
    majority = max(sum(r["label"] == c for r in rows) for c in range(3)) / len(rows)
    assert acc > majority + 0.2
    for r in rows:
        probs = [r["p_poor"], r["p_fair"], r["p_good"]]
        assert all(0.0 <= p <= 1.0 for p in probs) and sum(probs) == pytest.approx(1.0)
        assert r["prediction"] == max(range(3), key=lambda k: (probs[k], -k))
    imps = M.importances(model)
    assert len(imps) == model_spec.N_FEATURES + 1 and imps[0] == max(imps)


def test_saved_model_reloads_losslessly(spark, planted, tmp_path):
    model = M.fit(planted, {"maxIter": 5, "maxDepth": 3})
    path = str(tmp_path / "m")
    model.write().overwrite().save(path)
    again = OneVsRestModel.load(path)
    a = M.probabilities(model, planted).select("id", "p_poor", "p_fair", "p_good", "prediction")
    b = M.probabilities(again, planted).select("id", *[F.col(c).alias("b_" + c) for c in ("p_poor", "p_fair", "p_good", "prediction")])
    joined = a.join(b, "id")
    assert joined.where("p_poor <> b_p_poor or p_fair <> b_p_fair or p_good <> b_p_good or prediction <> b_prediction").count() == 0
    assert joined.count() == planted.count()


def test_two_class_training_still_gives_three_probabilities(spark, planted):
    model = M.fit(planted.where("label <> 1"), {"maxIter": 5, "maxDepth": 2})
    (r,) = M.probabilities(model, planted.limit(1)).collect()
    assert r["p_poor"] + r["p_fair"] + r["p_good"] == pytest.approx(1.0)


def test_classes_above_the_last_one_trained_get_probability_zero(spark, planted):
    model = M.fit(planted.where("label < 2"), {"maxIter": 3, "maxDepth": 2})
    for r in M.probabilities(model, planted.limit(20)).collect():
        assert r["p_good"] == 0.0 and r["p_poor"] + r["p_fair"] == pytest.approx(1.0) and r["prediction"] < 2
