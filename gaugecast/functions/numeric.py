"""Rounding and argmax Column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, places: int) -> Column:
    """Round half to even on the exact double value.

    The scaled value is itself rounded, so it can land on a tie that the exact
    one is above or below, as 2.675 does.  Splitting the value in two parts
    whose products are exact gives the rounding error, and its sign decides.
    """
    scale = F.lit(float(10**places))
    wide = c * F.lit(134217729.0)  # 2**27 + 1
    high = wide - (wide - c)
    scaled = c * scale
    error = (high * scale - scaled) + (c - high) * scale
    tie = scaled - F.floor(scaled) == 0.5
    whole = F.when(tie & (error > 0), F.ceil(scaled)).when(tie & (error < 0), F.floor(scaled)).otherwise(F.rint(scaled))
    return whole.cast("double") / scale


def argmax_first(values: list[Column]) -> Column:
    """1-based position of the largest value, ties to the first; NULL if any is NULL."""
    arr = F.array(*values)
    any_null = None
    for v in values:
        any_null = v.isNull() if any_null is None else (any_null | v.isNull())
    return F.when(~any_null, F.array_position(arr, F.array_max(arr)).cast("int"))
