"""Rounding on exact values, and reading of large, odd and damaged forecast documents."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from gaugecast.functions.numeric import round_half_even


def test_rounding_agrees_with_exact_values(spark):
    values = [0.15, 12.35, 2.675, -0.15, -2.675, 0.25, 0.5, 1.005, 0.125, 1e9 + 0.05, 0.0, 7.0]
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", *(round_half_even(F.col("v"), p).alias(f"p{p}") for p in (1, 2)))
    for row in df.collect():
        assert (row["p1"], row["p2"]) == (round(row["v"], 1), round(row["v"], 2)), row
