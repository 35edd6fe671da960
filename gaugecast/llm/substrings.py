"""Removal of word passages that already occurred earlier in the corpus.

A window is ``width`` consecutive words of one document.  A word goes if a window
over it has the same words as a window that starts earlier: in a document with a
smaller id, or further up in the same one.  Three steps find those windows:

1. Every window is represented by the smallest hash of its 8-word runs, which equal
   windows share.  Each partition counts the representatives in a count-min sketch;
   the merged sketch never underestimates, so windows it counts once are unique.
2. The windows estimated to repeat are grouped by 128-bit hashes of all their words,
   and each group keeps its first place only.
3. Each document learns which of its candidate windows are first places and drops
   the words under all other candidates.

A long run of copies costs rows in step 2, not pairs, and the copies of one window
are combined before the shuffle, so no passage is too common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.llm import sketch, tables
from gaugecast.llm.words import TextBlock, blocks, covered, mix, sliding, span_hashes, window_hashes

WIDTH = 20
RUN = 8

_PLACE_BITS = 30  # a text of 2 GB has no more words
_PLACES = 1 << _PLACE_BITS


def _word_hashes(block: TextBlock) -> np.ndarray:
    block.find_words()
    return span_hashes(block.data, block.starts, block.ends)


def _representatives(block: TextBlock, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all short runs, each window's smallest one, and which windows count."""
    runs = window_hashes(words, min(RUN, width))
    return runs, sliding(np.minimum, runs, width - min(RUN, width) + 1), block.windows_inside(width)


def _first_places(found: DataFrame, no_id: int, narrow: bool) -> DataFrame:
    """``doc, place`` of each window's first place.

    One number orders places by document and position, which keeps the aggregate hash-based:
    a long where the ids, counted from ``no_id``, are ``narrow`` enough, and else a slower decimal.
    """
    if narrow:
        rank = F.shiftleft(F.col("doc") - F.lit(no_id), _PLACE_BITS).bitwiseOR(F.col("place"))
        doc, place = F.shiftright("rank", _PLACE_BITS) + F.lit(no_id), F.col("rank").bitwiseAND(_PLACES - 1)
    else:
        rank = F.col("doc").cast("decimal(20,0)") * F.lit(_PLACES).cast("decimal(11,0)") + F.col("place")
        rank = rank.cast("decimal(38,0)")
        place = F.pmod("rank", F.lit(_PLACES).cast("decimal(38,0)"))
        doc = ((F.col("rank") - place) / F.lit(_PLACES).cast("decimal(11,0)")).cast("long")
    firsts = found.groupBy("k1", "k2").agg(F.min(rank).alias("rank"))
    return firsts.select(doc.alias("doc"), place.cast("int").alias("place"))


def dedup_substrings(docs: DataFrame, width: int = WIDTH, log2_cells: int = sketch.LOG2_CELLS) -> DataFrame:
    """Texts without repeated passages: ``doc_id, n_words, n_removed, text``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or blank
    text has no words and gives an empty text.  Kept words are joined by one space.
    Rows that share a ``doc_id`` (a null one included) are copies of one document: each
    is returned, cut alike.  An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    lowest, highest = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    narrow = lowest is None or (highest - lowest + 1 < 1 << 63 - _PLACE_BITS and lowest > -(1 << 63))
    no_id = (lowest or 0) - 1 if narrow else -(1 << 63)  # stands for null, before all others

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, block in blocks(batch["text"]):
            words = _word_hashes(block)
            runs, smallest, inside = _representatives(block, words, width)
            if len(smallest):
                # A run is counted where it is the smallest of some window over it.
                reach = len(runs) - len(smallest)
                lows = np.zeros(len(runs) + reach, np.uint64)
                lows[reach : reach + len(smallest)] = np.where(inside, smallest, 0)
                yield runs[runs == sliding(np.maximum, lows, reach + 1)]

    repeats = sketch.repeat_filter(docs, anchors, log2_cells)

    def candidates(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        words = _word_hashes(block)
        _, smallest, inside = _representatives(block, words, width)
        at = np.flatnonzero(inside)
        return words, at[repeats.may_repeat(smallest[at])]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch["doc_id"].fill_null(no_id))
            for first, _, block in blocks(batch["text"]):
                words, at = candidates(block)
                keys = [window_hashes(words, width, seed)[at] for seed in (0, 1)]
                doc = np.searchsorted(block.word_offsets, at, "right") - 1
                yield pa.record_batch(
                    [
                        *(pa.array(k.view(np.int64)) for k in keys),
                        pa.array(ids[first + doc]),
                        pa.array(at - block.word_offsets[doc]),
                    ],
                    names=["k1", "k2", "doc", "place"],
                )

    found = docs.mapInArrow(places, "k1 long, k2 long, doc long, place long")
    firsts = _first_places(found, no_id, narrow)
    firsts = firsts.groupBy("doc").agg(F.collect_list("place").alias("firsts"))
    key = F.coalesce("doc_id", F.lit(no_id))
    joined = docs.join(firsts, key == firsts["doc"], "left").select("doc_id", "text", "firsts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = batch["firsts"]
            sizes = np.asarray(firsts.value_lengths().fill_null(0))
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            flat = np.asarray(firsts.flatten())
            for i, j, block in blocks(batch["text"]):
                _, at = candidates(block)
                again = np.zeros(len(block.starts) + 1, bool)
                again[at] = True
                own = np.repeat(block.word_offsets[:-1], sizes[i:j]) + flat[offsets[i] : offsets[j]]
                again[own] = False
                removed = covered(np.flatnonzero(again), width, len(block.starts))
                yield pa.record_batch(
                    [
                        batch["doc_id"][i:j],
                        pa.array(np.diff(block.word_offsets)),
                        pa.array(_count(removed, block.word_offsets)),
                        joined_words(block, ~removed),
                    ],
                    names=["doc_id", "n_words", "n_removed", "text"],
                )

    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def _count(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def joined_words(block: TextBlock, kept: np.ndarray) -> pa.Array:
    """By document, its kept words joined by one space."""
    starts, ends = block.starts[kept], block.ends[kept]
    last = np.searchsorted(starts, block.offsets[1:]) - 1
    change = np.zeros(len(block.data) + 2, np.int8)
    change[starts] += 1
    np.subtract.at(change, ends, 1)
    take = np.cumsum(change[:-2], dtype=np.int8) > 0
    data = block.data.copy()
    follows = np.ones(len(ends), bool)
    follows[last[last >= 0]] = False
    data[ends[follows]] = 0x20
    take[ends[follows]] = True
    offsets = np.concatenate([[0], np.cumsum(take)])[block.offsets]
    return pa.StringArray.from_buffers(
        block.docs, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(data[take].tobytes())
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts 20-word passages seen earlier from all documents; kept words as a digest."""
    cut = dedup_substrings(tables.load(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
