"""Scoring and labelling of wide rows by each site's rubric, in one pass.

Both rubrics are evaluated as column expressions chosen per row by the site's
normalised rubric; components a rubric does not use are NULL and left out of
the composite score.  Rows of sites without a known rubric are set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.functions import rubric as R

LABEL_COLUMNS = R.SCORE_COLUMNS + ["composite_score", "condition"]


def _is(rubric_name: str) -> Column:
    return F.col("rubric") == F.lit(rubric_name)


def score_columns() -> dict[str, Column]:
    """Component scores for a frame holding the sensors, stability flag and ``rubric``."""
    tail, main = _is("tailwater"), _is("mainstem")
    return {
        "score_water_temp": R.score(R.WATER_TEMP),
        "score_discharge": F.when(tail, R.score(R.TAILWATER_DISCHARGE)).when(main, R.score(R.MAINSTEM_DISCHARGE)),
        "score_stability": F.when(tail, R.stability_score(F.col("discharge_stable_1hr"))),
        "score_dissolved_oxygen": F.when(tail, R.score(R.OXYGEN)),
        "score_turbidity": F.when(main, R.score(R.TURBIDITY)),
    }


def composite() -> Column:
    total = F.lit(0.0)
    for c in R.SCORE_COLUMNS:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    return total


def condition() -> Column:
    c = F.col("composite_score")
    return (
        F.when(_is("tailwater"), R.classify(c, R.TAILWATER_CLASSES))
        .when(_is("mainstem"), R.classify(c, R.MAINSTEM_CLASSES))
    )


def label_rows(df: DataFrame) -> DataFrame:
    """Adds the five scores, ``composite_score`` and ``condition``; drops unknown rubrics.

    ``df`` needs the sensor columns, ``discharge_stable_1hr`` and a normalised
    ``rubric`` column.
    """
    known = df.where(F.col("rubric").isNotNull())
    return (
        known.withColumns(score_columns())
        .withColumn("composite_score", composite())
        .withColumn("condition", condition())
    )


def score_grid(composites: DataFrame) -> DataFrame:
    """Condition of every half-point composite score of each rubric in ``composites``.

    ``composites`` holds one ``rubric`` per row; the score range is generated
    from the rubric's maximum.
    """
    top = F.when(_is("tailwater"), F.lit(int(R.MAX_SCORE["tailwater"] * 2))).when(
        _is("mainstem"), F.lit(int(R.MAX_SCORE["mainstem"] * 2))
    )
    return (
        composites.select("rubric", F.explode(F.sequence(F.lit(0), top)).alias("_half"))
        .withColumn("composite_score", F.col("_half") / F.lit(2.0))
        .withColumn("condition", condition())
        .select("rubric", "composite_score", "condition")
    )
