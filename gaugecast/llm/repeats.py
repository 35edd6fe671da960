"""Removal of long byte strings that occur more than once in the corpus.

A byte goes if some string of ``WIDTH`` bytes over it also starts at another place.  The
corpus is searched by the suffixes at a few anchors, which are grouped by hashes of their
beginnings and never sorted:

1. Every such string has an anchor, the place in its first ``REACH`` bytes whose next
   eight bytes hash lowest.  Equal strings have equal anchors, and neighbours mostly share
   one, so some 1 in 65 suffixes stands for all.
2. Suffixes are told apart by the hash of a common prefix.  A sketch merged from all
   partitions closes those whose prefix is nowhere else.
3. The others are refined by all bytes under the anchor's strings.  Equal surroundings
   mean that all these strings repeat.
4. Where a prefix repeats but its surroundings differ, a repeat begins or ends.  Only
   there are single strings compared, by 128-bit hashes, after a second sketch has closed
   those that are nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast import session
from gaugecast.llm import sketch, tables
from gaugecast.llm.words import U64, TextBlock, blocks, mix, per_group, sliding, span_sums, window_hashes

WIDTH = 400
REACH = 128
GRAM = 8

_NO_ID = -(1 << 63)


def _anchors(block: TextBlock, width: int, reach: int) -> tuple[np.ndarray, ...]:
    """Anchors of a block, and the first and last string start that each stands for."""
    n = len(block.data)
    sizes = np.diff(block.offsets)
    if n < width or sizes.max() < width:
        return (np.zeros(0, np.int64),) * 3
    ends = np.zeros(n + 1, np.int8)
    long = sizes >= width
    ends[block.offsets[:-1][long]] += 1
    np.subtract.at(ends, block.offsets[1:][long] - width + 1, 1)
    starts = np.flatnonzero(np.cumsum(ends[:-1], dtype=np.int8))
    grams = window_hashes(mix(block.data.astype(U64) + U64(1)), GRAM)
    keys = grams & U64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=U64)
    at = (sliding(np.minimum, keys, reach)[starts] & U64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    return at[first], starts[first], starts[np.append(first[1:], len(starts)) - 1]


def cut_repeats(docs: DataFrame, width: int = WIDTH, reach: int = REACH, log2_cells: int = sketch.LOG2_CELLS) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``.  ``kept`` holds the remaining UTF-8 bytes, which
    may begin or end within a character; ``n_spans`` counts the runs that went.  Strings
    never cross documents and are judged on the input.  A null text is empty, and texts
    shorter than ``width`` stay whole.  Rows that share an id (a null one included) count
    as several texts, and all lose what repeats in any of them.  An empty table gives no
    rows.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    prefix = width - reach + 1

    def stored(df: DataFrame, name: str) -> DataFrame:
        folder = session.run_folder(spark, name)
        df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    def prefixes(block: TextBlock) -> tuple[np.ndarray, ...]:
        at, low, high = _anchors(block, width, reach)
        return span_sums(block.data, at, at + prefix), at, low, high

    def hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, block in blocks(batch["text"]):
            yield prefixes(block)[0]

    repeats = sketch.repeat_filter(docs, hashes, log2_cells)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch["doc_id"].fill_null(_NO_ID))
            for i, _, block in blocks(batch["text"]):
                common, at, low, high = prefixes(block)
                open_ = repeats.may_repeat(common)
                common, at, low, high = common[open_], at[open_], low[open_], high[open_]
                shape = mix((at - low).astype(U64) << U64(32) | (high - low).astype(U64))
                around = [span_sums(block.data, low, high + width, seed) ^ shape for seed in (1, 2)]
                doc = np.searchsorted(block.offsets, at, "right") - 1
                base = block.offsets[doc]
                columns = [ids[i + doc], low - base, high - base, common.view(np.int64), *(a.view(np.int64) for a in around)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["doc", "low", "high", "common", "u1", "u2"])

    found = stored(docs.mapInArrow(suffixes, "doc long, low long, high long, common long, u1 long, u2 long"), "suffixes")
    repeats.drop()
    classes = found.groupBy("common", "u1", "u2").agg(F.count(F.lit(1)).alias("n"))
    mixed = classes.groupBy("common").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    classes = classes.join(mixed.select(F.col("common").alias("_c"), F.lit(True).alias("edge")), F.col("common") == F.col("_c"), "left")
    classes = classes.where("n > 1 or edge").select(F.col("common").alias("_common"), F.col("u1").alias("_u1"), F.col("u2").alias("_u2"), "n", F.coalesce("edge", F.lit(False)).alias("edge"))
    judged = found.join(classes, (F.col("common") == F.col("_common")) & (F.col("u1") == F.col("_u1")) & (F.col("u2") == F.col("_u2")))
    judged = stored(judged.select("doc", "low", "high", "common", "u1", "u2", "n", "edge"), "judged-suffixes")
    whole = judged.where("n > 1").select("doc", "low", "high")

    # At edges one suffix of each kind is enough to compare strings with.  Texts stay where
    # they are: sketches tell each task which of its texts have some, and which they are.
    kind = stored(judged.where("edge").groupBy("common", "u1", "u2").agg(F.min(F.struct("doc", "low")).alias("at")), "edge-suffixes")
    edged = sketch.membership(kind.select("at.doc"), log2_cells)
    compared = sketch.membership(kind.select(F.col("common").bitwiseXOR(F.col("at.doc")).bitwiseXOR(F.shiftleft("at.low", 40)).alias("name")), log2_cells)

    def edge_strings(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """By block: document, place and two hashes of the strings that compared suffixes stand for."""
        batch = batch.filter(pa.array(edged.may_repeat(np.asarray(batch["doc_id"].fill_null(_NO_ID)).view(U64))))
        ids = np.asarray(batch["doc_id"].fill_null(_NO_ID))
        for i, _, block in blocks(batch["text"]):
            common, at, low, high = prefixes(block)
            doc = np.searchsorted(block.offsets, at, "right") - 1
            names = common ^ ids[i + doc].view(U64) ^ (low - block.offsets[doc]).astype(U64) << U64(40)
            chosen = compared.may_repeat(names)
            low, high, doc = low[chosen], high[chosen], doc[chosen]
            n = high - low + 1
            begin = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            owner = np.repeat(doc, n)
            yield ids[i + owner], begin - block.offsets[owner], *(span_sums(block.data, begin, begin + width, seed) for seed in (1, 2))

    twice = sketch.repeat_filter(docs, lambda batch: (first for _, _, first, _ in edge_strings(batch)), log2_cells)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, at, first, second in edge_strings(batch):
                found = twice.may_repeat(first)
                columns = [doc[found], at[found], first[found].view(np.int64), second[found].view(np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["doc", "low", "h1", "h2"])

    asked = stored(docs.mapInArrow(strings, "doc long, low long, h1 long, h2 long"), "edge-strings")
    for used in (edged, compared, twice):
        used.drop()
    # The sketch lets few single strings through; stored, their size tells Spark how to join them.
    once = stored(asked.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n")).where("n = 1").select(F.col("h1").alias("_h1"), F.col("h2").alias("_h2")), "single-strings")
    single = asked.join(once, (F.col("h1") == F.col("_h1")) & (F.col("h2") == F.col("_h2")), "left_anti").select("doc", "low", F.col("low").alias("high"))
    spans = stored(whole.unionByName(single).groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("spans")), "removed-spans")
    losing = sketch.membership(spans.select("doc"), log2_cells)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, block in blocks(batch["text"]):
                own = batch["spans"][i:j]
                doc = np.repeat(np.arange(j - i), np.asarray(own.value_lengths().fill_null(0)))
                low, high = (np.asarray(own.flatten().field(k)) for k in (0, 1))
                sizes = np.diff(block.offsets)
                change = np.zeros(len(block.data) + 1, np.int32)
                np.add.at(change, block.offsets[doc] + np.minimum(low, sizes[doc]), 1)
                np.subtract.at(change, block.offsets[doc] + np.minimum(high + width, sizes[doc]), 1)
                gone = np.cumsum(change[:-1]) > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                heads = block.offsets[:-1][sizes > 0]
                begins[heads] = gone[heads]
                kept = np.concatenate([[0], np.cumsum(~gone)])[block.offsets].astype(np.int32)
                texts = pa.BinaryArray.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(kept), pa.py_buffer(block.data[~gone])])
                yield pa.record_batch([batch["doc_id"][i:j], pa.array(sizes), pa.array(per_group(gone, block.offsets)), pa.array(per_group(begins, block.offsets)), texts], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    # Only texts that lose bytes, and few others, are moved to where their spans are.
    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(losing.may_repeat(np.asarray(batch["doc_id"].fill_null(_NO_ID)).view(U64))))

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = batch.filter(pa.array(~losing.may_repeat(np.asarray(batch["doc_id"].fill_null(_NO_ID)).view(U64))))
            none = pa.nulls(rest.num_rows, pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())])))
            yield pa.record_batch([rest["doc_id"], rest["text"], none], names=["doc_id", "text", "spans"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    joined = docs.mapInArrow(moved, "doc_id long, text string").join(spans, F.coalesce("doc_id", F.lit(_NO_ID)) == F.col("doc"), "left")
    cut_texts = joined.select("doc_id", "text", "spans").mapInArrow(cut, schema)
    return cut_texts.unionByName(docs.mapInArrow(lambda batches: cut(untouched(batches)), schema))


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts 400-byte strings that occur more than once from all documents; the rest as a digest."""
    cut = cut_repeats(tables.load(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
