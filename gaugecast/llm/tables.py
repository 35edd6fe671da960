"""Reading the text tables, and the shared folder that operators write to."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 1000

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One text table of ``data_dir``, read with a declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if name == "documents":  # files may store n_chars as int or bigint
        return spark.read.parquet(path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def limit_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Lets Spark hand at most ``rows`` whole texts at once to a Python worker, since texts are long."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(setting))
    if not 0 < now <= rows:
        spark.conf.set(setting, rows)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
