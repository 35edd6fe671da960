"""Grouping the spelling variants of frequent words.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Such an edit changes the letter counts of a word by a squared distance of one or two, and
the word's length by one at most.  So words are compared in blocks of two adjacent
lengths: one matrix product of their letter counts gives all squared distances, and the
few pairs within reach are checked letter by letter.

One edit leaves the first or the last half of a word as it was.  Blocks therefore hold
only words that share one of these halves, and a large block is dealt to several tasks
in pairs of slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast import session
from gaugecast.llm.words import TextBlock, blocks, per_group

LEAST_CHARS = 6
LEAST_COUNT = 5
FORM_FACTOR = 5  # how much more frequent a word's form must be

SLICE_WORDS = 2048
BLOCK_WORDS = 1024
COUNT_BYTES = 8 << 20

_LETTERS = 26 + 64  # a to z, then U+00C0 to U+00FF
_LEAD = 0xC3  # first of the two bytes of U+00C0 to U+00FF

_LOWER = np.full(256, 0x20, np.uint8)
for _byte in range(26):
    _LOWER[[65 + _byte, 97 + _byte]] = 97 + _byte


def letter_runs(block: TextBlock) -> TextBlock:
    """The block in lower case (A to Z only), with its runs of Latin letters as words."""
    data = _LOWER[block.data]
    lead = np.flatnonzero(block.data == _LEAD)
    data[lead] = _LEAD
    data[lead + 1] = block.data[lead + 1]
    runs = TextBlock(data, block.offsets)
    runs.find_words()
    return runs


def word_counts(docs: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` for the runs of Latin letters in all texts that are long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, block in blocks(batch["text"], COUNT_BYTES):
                runs = letter_runs(block)
                two = np.concatenate([[0], np.cumsum(runs.data == _LEAD)])
                long = runs.ends - runs.starts - two[runs.ends] + two[runs.starts] >= least_chars
                starts, ends = runs.starts[long], runs.ends[long]
                change = np.zeros(len(runs.data) + 1, np.int8)
                change[starts] += 1
                change[ends] -= 1
                packed = runs.data[np.cumsum(change[:-1], dtype=np.int8) > 0]
                offsets = np.concatenate([[0], np.cumsum(ends - starts)])
                words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(packed))
                found = pc.value_counts(words)
                yield pa.record_batch([found.field("values").cast(pa.string()), found.field("counts")], names=["word", "n"])

    found = docs.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _shared_halves(words: DataFrame) -> DataFrame:
    """``length, half, a, b, word, n``: each word in the blocks where its near words are.

    A block holds the words of ``length`` and of one letter less that share a half.  The
    words of a large block are in slices, and each pair of slices is a block of its own.
    """
    length, half = F.length("word"), F.floor((F.col("length") - 1) / 2).cast("int")
    lengths = words.withColumn("length", F.explode(F.array(length, length + 1)))
    ends = F.array(F.concat(F.lit("<"), F.substring("word", F.lit(1), half)), F.concat(F.lit(">"), F.expr("right(word, int(floor((length - 1) / 2)))")))
    rows = lengths.withColumn("half", F.explode(ends))
    sizes = rows.groupBy("length", "half").agg(F.ceil(F.count(F.lit(1)) / SLICE_WORDS).cast("int").alias("slices")).where("slices > 1")
    rows = rows.join(sizes, ["length", "half"], "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("slices")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    return rows.select("length", "half", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "word", "n")


def _codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes from 1 of some words, one row each, from the left and from the right, and lengths."""
    _, offsets, data = words.cast(pa.large_string()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    heads = data & 0xC0 != 0x80
    after = np.append(data[1:], 0)
    codes = np.where(data == _LEAD, after.astype(np.int16) - 0x80 + 27, data.astype(np.int16) - 96)[heads].astype(np.uint8)
    lengths = per_group(heads, offsets - offsets[0])
    row = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    left = np.zeros((len(words), lengths.max()), np.uint8)
    right = np.zeros_like(left)
    left[row, place] = codes
    right[row, lengths[row] - 1 - place] = codes
    return left, right, lengths


def _leading(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many codes two rows share before the first that differs."""
    differs = a != b
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def near_pairs(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of distinct words that one edit apart, each pair once."""
    left, right, lengths = _codes(words)
    row, place = np.nonzero(left)
    counts = np.bincount(row * _LETTERS + left[row, place] - 1, minlength=len(left) * _LETTERS).reshape(-1, _LETTERS).astype(np.float32)
    size = (counts**2).sum(axis=1)
    apart = size[:, None] + size[None, :] - 2 * (counts @ counts.T)
    a, b = np.nonzero((apart <= 2) & (apart > 0))  # a word may be in a block twice
    once = (a < b) & (np.abs(lengths[a] - lengths[b]) <= 1)
    a, b = a[once], b[once]
    # An edit lies between what two words share on the left and what they share on the right.
    longer = np.maximum(lengths[a], lengths[b])
    near = _leading(left[a], left[b]) + _leading(right[a], right[b]) >= longer - 1
    return a[near], b[near]


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every pair of near words, in both directions, from ``word, n``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def pairs() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            word, n = (rows[c].combine_chunks() for c in ("word", "n"))
            a, b = near_pairs(word)
            ones, others = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
            return pa.record_batch([word.take(ones), word.take(others), n.take(others)], names=["word", "near", "near_n"])

        last, size = None, 0
        for batch in batches:
            key = np.asarray(batch["block"])
            edges = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            for i, j in zip(edges[:-1], edges[1:]):
                if i == j:
                    continue
                if key[i] != last and size >= BLOCK_WORDS:
                    yield pairs()
                    held, size = [], 0
                held.append(batch.slice(i, j - i))
                last, size = key[i], size + j - i
        if held:
            yield pairs()

    # Equal numbers of two blocks would only put both into one product.
    rows = _shared_halves(words).select(F.xxhash64("length", "half", "a", "b").alias("block"), "length", "word", "n")
    dealt = rows.repartition("block").sortWithinPartitions("length", "block")
    return dealt.select("block", "word", "n").mapInArrow(compare, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: where following the forms ends.

    Each step leads to a word several times as frequent, so chains are short, and each
    round doubles the steps taken.
    """
    spark = forms.sparkSession
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        folder = session.run_folder(spark, "word-roots")
        reached.write.parquet(folder)
        reached = spark.read.schema("word string, root string").parquet(folder)
        further = reached.select(F.col("word").alias("_at"), F.col("root").alias("_root"))
        if reached.join(further, reached["root"] == further["_at"], "left_semi").isEmpty():
            return reached
        reached = reached.join(further, reached["root"] == further["_at"], "left").select("word", F.coalesce("_root", "root").alias("root"))


def spelling_variants(docs: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT, factor: int = FORM_FACTOR) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of the ``text`` column.

    Words are runs of Latin letters, in lower case for A to Z, with at least ``least_chars``
    letters and ``least_count`` occurrences.  A word's ``form`` is its most frequent near
    word (the first in code-point order where several are), if that occurs at least
    ``factor`` times as often as the word; else null.  ``root`` is where following the forms
    ends, the word itself if it has none.  Null and empty texts hold no words, repeated rows
    count again, other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = session.run_folder(spark, "word-counts")
    word_counts(docs, least_chars, least_count).write.parquet(folder)
    words = spark.read.schema("word string, n long").parquet(folder)

    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    around = near_words(words).groupBy(F.col("word").alias("_word")).agg(F.count(F.lit(1)).alias("n_near"), best)
    form = (-F.col("best.less") >= factor * F.col("n"))
    folder = session.run_folder(spark, "word-forms")
    words.join(around, words["word"] == around["_word"], "left").select(
        "word",
        F.when(form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(form, -F.col("best.less")).alias("form_n"),
    ).write.parquet(folder)
    judged = spark.read.schema("word string, form string, n long, n_near long, form_n long").parquet(folder)
    roots = _roots(judged.where("form is not null").select("word", "form"))
    joined = judged.join(roots.withColumnRenamed("word", "_word"), F.col("word") == F.col("_word"), "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
