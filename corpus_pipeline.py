"""From raw documents to token files for training, in five stages.

Each stage takes the documents that the one before kept, and all but the last return
documents of the same columns.  Null and empty texts fail the quality rules, so later
stages don't meet them.  Rows are dropped by their id, or by their text where the id is
null; rows that share one share their fate.  Without documents, every stage returns none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast import session
from gaugecast.llm import decontamination, fertility, mixing, near_duplicates, tables, token_files


def _number(docs: DataFrame) -> Column:
    """The id, or a number made from the text where it is null.

    Such numbers are 2**62 or more, so that of near duplicates one with an id is kept.
    """
    return F.coalesce(docs["doc_id"], F.xxhash64(docs["text"]).bitwiseAND(2**62 - 1) + F.lit(2**62))


def _named(docs: DataFrame) -> DataFrame:
    """``doc_id, text``, without null ids."""
    return docs.select(_number(docs).alias("doc_id"), "text")


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents not named by ``ids``; those are stored first, so that Spark knows their size."""
    folder = session.run_folder(docs.sparkSession, "dropped")
    ids.select(F.col("doc_id").alias("_dropped")).distinct().write.parquet(folder)
    dropped = docs.sparkSession.read.schema("_dropped long").parquet(folder)
    return docs.join(dropped, _number(docs) == dropped["_dropped"], "left_anti")


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    judged = [c for c in docs.columns if c in ("text", "lang")]
    others = F.struct(*(c for c in docs.columns if c not in judged)).alias("_others")
    found = fertility.judge(docs.select(*judged, others), tables.tokenizer_file(fertility.VOCABULARY))
    return found.where("kept").select(*(c if c in judged else F.col(f"_others.`{c}`") for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return _without(docs, near_duplicates.near_duplicates(_named(docs)).where("not kept"))


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark items."""
    return _without(docs, decontamination.contaminated(_named(docs), tables.load(spark, sf_dir, "benchmark")))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents as often as the weights of their sources ask."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes token files, and lists each document's place in them."""
    vocabulary = tables.tokenizer_file(token_files.VOCABULARY)
    return token_files.read_token_files(token_files.write_token_files(docs, vocabulary, session.run_folder(spark, "token-ids")))


STAGES = [
    ("quality rules", good_text),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", unseen_benchmarks),
    ("source mixing", weighted_sources),
    ("token files", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``; each result is stored for the next."""
    docs = tables.load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = session.run_folder(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
