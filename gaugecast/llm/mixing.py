"""Mixing sources of documents to target weights.

Each source gets a budget of words by its weight, but at most ``MAX_REPEATS`` times what
it has; what is left over goes to the others.  Every document has a fixed hash, and a
source's budget becomes a threshold: documents with a hash below it are taken.  The
threshold is found from sums of words by source and hash bucket.  Only the bucket on the
boundary is looked at again, in finer buckets, until it holds a single document.  No
documents are sorted, and a larger budget only adds to what a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugecast import session
from gaugecast.llm import tables

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
TOTAL = 1.5
MAX_REPEATS = 2

HASH_BITS = 48
STEP_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_hash(docs: DataFrame) -> Column:
    """A number of 48 bits that stays the same for a document in every run."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit("mix")), 64 - HASH_BITS)


def default_weights(sources: DataFrame) -> DataFrame:
    """Weights 5, 2 and 1 in turn, over the sources in order of their names, null last."""
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(WEIGHTS)  # one row a source
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), turn.cast("int") + 1))


def targets(sources: DataFrame, total: float = TOTAL) -> DataFrame:
    """Adds ``target`` to ``source, source_size, weight``: shares of ``total`` times all words.

    Sources fill up in the order in which they reach their limit; once the next one
    wouldn't, all the rest share what remains by weight.
    """
    limit = MAX_REPEATS * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))  # one row a source
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    found = sources.withColumn("_rate", (total * F.sum("source_size").over(whole) - full) / rest)
    found = found.withColumn("_rate", F.min(F.when(F.col("_rate") * F.col("weight") <= limit, F.struct(limit / F.col("weight"), "_rate"))).over(whole)["_rate"])
    share = F.least(limit.cast("double"), F.col("_rate") * F.col("weight"))
    return found.withColumn("target", F.coalesce(share, limit.cast("double"))).drop("_rate")


def _stored(rules: DataFrame, name: str) -> DataFrame:
    """A table of one row a source, written and read again.

    Spark then knows its size before it joins it to documents, and needn't shuffle those by
    source, which would put a large source into one task.
    """
    folder = session.run_folder(rules.sparkSession, name)
    rules.write.parquet(folder)
    return rules.sparkSession.read.schema(rules.schema).parquet(folder)


def plan(sizes: DataFrame, weights: DataFrame | None = None, total: float = TOTAL) -> DataFrame:
    """By source: ``source, source_size, target, copies, threshold``.

    ``sizes`` has ``source, size, hash`` for every document; ``weights`` has a positive
    ``weight`` for each ``source``.  All documents of a source are taken ``copies`` times,
    and those with a hash below ``threshold`` once more.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        sources = default_weights(sources)
    else:
        weights = weights.select(F.col("source").alias("_source"), "weight")
        sources = sources.join(weights, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    sources = targets(sources, total).withColumn("copies", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
    need = F.col("target") - F.col("copies") * F.col("source_size")
    sources = _stored(sources.withColumn("need", need), "mix-budgets")

    at = sources.where("need > 0").select(F.col("source").alias("_source"), "need", F.lit(0).cast("long").alias("prefix"))
    for shift in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        inside = F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("hash", shift + STEP_BITS) == F.col("prefix"))
        buckets = sizes.join(at, inside).groupBy("_source", "need", F.shiftright("hash", shift).alias("prefix")).agg(F.sum("size").alias("words"))
        so_far = F.sum("words").over(Window.partitionBy("_source").orderBy("prefix"))  # at most 4,096 rows a source
        boundary = F.min(F.when(F.col("so_far") >= F.col("need"), F.struct("prefix", (F.col("need") - F.col("so_far") + F.col("words")).alias("need"), "words")))
        last = F.max(F.struct("prefix", F.col("words").cast("double").alias("need"), "words"))  # rounding can leave the need just above the sum
        at = buckets.withColumn("so_far", so_far).groupBy("_source").agg(F.coalesce(boundary, last).alias("at")).select("_source", "at.*")
        words = _stored(at, "mix-boundaries")
        at = words.drop("words")
    nearer = F.when(F.col("need") * 2 >= F.col("words"), F.col("prefix") + 1).otherwise(F.col("prefix"))
    thresholds = words.select("_source", nearer.alias("threshold"))
    found = sources.join(thresholds, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "copies", F.coalesce("threshold", F.lit(0)).alias("threshold")
    )
    return _stored(found, "mix-plan")


def times_taken() -> Column:
    return F.col("copies") + (F.col("hash") < F.col("threshold")).cast("long")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, total: float = TOTAL) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, taken``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; sizes count words and ``taken`` counts
    them with repeats.  A null source is a source like others.  A null or blank text has
    size 0 and takes nothing.  Repeated rows share a hash and are taken alike.  An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    folder = session.run_folder(spark, "mix-sizes")
    docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), document_hash(docs).alias("hash")).write.parquet(folder)
    sizes = spark.read.parquet(folder)
    budget = plan(sizes, weights, total).withColumnRenamed("source", "_source")
    taken = F.col("size") * times_taken()
    joined = sizes.join(budget, F.col("source").eqNullSafe(F.col("_source")))
    return joined.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, total: float = TOTAL) -> DataFrame:
    """The mix itself: the rows and columns of ``docs``, each row as often as it is taken."""
    spark = docs.sparkSession
    folder = session.run_folder(spark, "mix-sizes")
    docs.select("source", word_count(F.col("text")).alias("size"), document_hash(docs).alias("hash")).write.parquet(folder)
    rules = plan(spark.read.parquet(folder), weights, total).select(F.col("source").alias("_source"), "copies", "threshold")
    hashed = docs.select(F.struct("*").alias("_row"), F.col("source").alias("_own"), document_hash(docs).alias("hash"))
    taken = hashed.join(rules, F.col("_own").eqNullSafe(F.col("_source"))).withColumn("_times", times_taken().cast("int"))
    return taken.select("_row", F.explode(F.array_repeat(F.lit(1), F.col("_times")))).select("_row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training mix of all documents at one and a half times the corpus's words."""
    return mix_sources(tables.load(spark, data_dir, "documents"))
