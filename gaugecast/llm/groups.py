"""Connected groups of linked items, found by Spark however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast import session


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``), root being its group's smallest node.

    Each round points all neighbours of a node to the smallest of them: first the larger
    ones, then the smaller ones.  Long chains shrink by a constant factor a round, no
    neighbourhood is ever gathered, and each round is stored, so a lost executor costs
    that round at most.
    """
    spark = links.sparkSession

    def stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
        folder = session.run_folder(spark, "links")
        edges.distinct().write.parquet(folder)
        edges = spark.read.schema("a long, b long").parquet(folder)
        return edges, tuple(edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b") % 2**31)).first())

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        around = edges.unionByName(back) if larger else edges
        least = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a")).withColumnRenamed("a", "at")
        near = around.join(least, around["a"] == least["at"])
        moved = near.where(F.col("b") > F.col("a") if larger else F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        return moved if larger else moved.unionByName(least.select(F.col("at").alias("a"), F.col("low").alias("b")))

    edges, state = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        edges, new = stored(star(star(edges, True), False).where("a != b"))
        if new == state:
            break
        state = new
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
