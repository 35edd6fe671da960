"""Point rubrics that score sensor readings and label a row Good, Fair or Poor.

A rubric component is a list of bands ``(points, low, high, low_closed,
high_closed)``; a value scores the points of the first band that holds it and 0
when none does.  A missing reading (NULL or NaN) scores the component's neutral
value, half its maximum.  The composite score is the sum of the components a
rubric uses and is classified by closed bands with Poor as the fallback, so a
half-point score that falls between two bands is Poor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = None  # an open end of a band

Band = tuple[float, float | None, float | None, bool, bool]


@dataclass(frozen=True)
class Component:
    name: str          # output column, such as score_water_temp
    source: str        # input column, such as water_temp_c
    bands: tuple[Band, ...]
    neutral: float


# Water temperature for cold-water fish, degrees C.
WATER_TEMP = Component(
    "score_water_temp", "water_temp_c",
    (
        (3.0, 10.0, 18.0, True, True),
        (2.0, 7.0, 10.0, True, False),
        (2.0, 18.0, 21.0, False, True),
        (1.0, 4.0, 7.0, True, False),
        (1.0, 21.0, 24.0, False, True),
    ),
    1.5,
)

# Tailwater discharge below a dam, cfs: moderate releases fish best.
TAILWATER_DISCHARGE = Component(
    "score_discharge", "discharge_cfs",
    (
        (3.0, 600.0, 1800.0, True, True),
        (2.0, 300.0, 600.0, True, False),
        (2.0, 1800.0, 2500.0, False, True),
        (1.0, 100.0, 300.0, True, False),
        (1.0, 2500.0, 4000.0, False, True),
    ),
    1.5,
)

# Dissolved oxygen, mg/L.
OXYGEN = Component(
    "score_dissolved_oxygen", "dissolved_oxygen_mgl",
    (
        (2.0, 8.0, INF, True, False),
        (1.0, 6.0, 8.0, True, False),
    ),
    1.0,
)

# Mainstem discharge, cfs.
MAINSTEM_DISCHARGE = Component(
    "score_discharge", "discharge_cfs",
    (
        (2.0, 800.0, 2000.0, True, True),
        (1.0, 400.0, 800.0, True, False),
        (1.0, 2000.0, 3500.0, False, True),
    ),
    1.0,
)

# Turbidity, FNU: clear water (negative readings included) scores best.
TURBIDITY = Component(
    "score_turbidity", "turbidity_fnu",
    (
        (2.0, INF, 5.0, False, True),
        (1.0, 5.0, 15.0, False, True),
    ),
    1.0,
)

STABILITY_NEUTRAL = 0.5
STABILITY_THRESHOLD_CFS = 200.0

# Condition bands on the composite score, closed at both ends; anything else is Poor.
TAILWATER_CLASSES = (("Good", 7.0, 9.0), ("Fair", 4.0, 6.0), ("Poor", 0.0, 3.0))
MAINSTEM_CLASSES = (("Good", 5.0, 7.0), ("Fair", 3.0, 4.0), ("Poor", 0.0, 2.0))

# Highest composite score of each rubric.
MAX_SCORE = {"tailwater": 9.0, "mainstem": 7.0}

# Wadeable discharge limit of each rubric, cfs.
HIGH_WATER_LIMIT = {"tailwater": 1800, "mainstem": 2000}

RUBRICS = ("tailwater", "mainstem")

SCORE_COLUMNS = [
    "score_water_temp",
    "score_discharge",
    "score_stability",
    "score_dissolved_oxygen",
    "score_turbidity",
]

CONDITIONS = ("Poor", "Fair", "Good")  # class order: label 0, 1, 2


def missing_as_null(c: Column) -> Column:
    """NaN readings count as missing, like NULL."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def _in_band(v: Column, band: Band) -> Column:
    _, lo, hi, lo_closed, hi_closed = band
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((v >= lo) if lo_closed else (v > lo))
    if hi is not None:
        cond = cond & ((v <= hi) if hi_closed else (v < hi))
    return cond


def banded_score(value: Column, component: Component) -> Column:
    v = missing_as_null(value)
    out = F.when(v.isNull(), F.lit(component.neutral))
    for band in component.bands:
        out = out.when(_in_band(v, band), F.lit(band[0]))
    return out.otherwise(F.lit(0.0))


def score(component: Component, df_col: Column | None = None) -> Column:
    return banded_score(F.col(component.source) if df_col is None else df_col, component)


def stability_score(flag: Column) -> Column:
    return F.coalesce(flag.cast("double"), F.lit(STABILITY_NEUTRAL))


def stability_flag(delta_1h: Column, threshold: float = STABILITY_THRESHOLD_CFS) -> Column:
    """1 when the absolute one-hour change is strictly below the threshold, NULL with it."""
    return (F.abs(delta_1h) < F.lit(threshold)).cast("int")


def classify(composite: Column, classes) -> Column:
    out = None
    for name, lo, hi in classes:
        cond = composite.between(lo, hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit("Poor"))


def normalise_rubric(raw: Column) -> Column:
    """Rubric name trimmed and lower-cased; NULL unless it names a known rubric."""
    r = F.lower(F.trim(raw))
    return F.when(r.isin(*RUBRICS), r)


def encode_condition(cond: Column) -> Column:
    """Poor, Fair, Good -> 0, 1, 2; anything else NULL."""
    out = None
    for i, name in enumerate(CONDITIONS):
        out = F.when(cond == name, F.lit(i)) if out is None else out.when(cond == name, F.lit(i))
    return out.cast("int")


def decode_condition(label: Column) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in CONDITIONS]), label.cast("int") + 1)
