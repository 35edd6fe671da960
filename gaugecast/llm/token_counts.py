"""Token counts of whole texts.

Texts are encoded inside Arrow functions that return lengths only, so ids never leave
the worker.  Batches are cut by bytes, not rows, and long texts are divided where the
vocabulary itself would cut, so one long text neither fills memory nor changes counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gaugecast.llm import tables
from gaugecast.llm.encoding import BATCH_BYTES, encoder
from gaugecast.llm.words import blocks

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 1024


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``vocabulary`` is the path of a tokenizer file that every executor can open.  No
    begin, end or padding tokens are counted and nothing is truncated.  A null or empty
    text has no bytes and no tokens.  Each row is counted by itself, so repeated rows and
    null ids come back as they are; an empty table gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, block in blocks(batch["text"], BATCH_BYTES):
                tokens = encoder(vocabulary).counts(block)
                yield pa.record_batch(
                    [batch["doc_id"][i:j], pa.array(np.diff(block.offsets)), pa.array(tokens), pa.array(tokens > limit)],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, to plan context lengths and training budgets."""
    return count_tokens(tables.load(spark, data_dir, "documents"), tables.tokenizer_file(VOCABULARY))
