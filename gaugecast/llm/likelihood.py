"""How likely texts are under a language model that is trained on the same corpus.

A gated recurrent network (``recurrent``) reads each text word by word and predicts the
next one.  It names the most frequent words itself; for all others it predicts their kind,
taken from how a word ends, and the word's count within its kind does the rest.  So every
word has a probability, also one never seen, and those of all words sum to one.

1. Spark counts all words of the training texts.
2. Texts are stored as short codes, with the counts of their words added up.  Counts of
   the most frequent words are handed to every task; the others are joined.
3. The network learns in turns.  In each turn, tasks start from the same parameters and
   learn from all training texts that they hold, and their results are averaged by the
   number of words.  Each training text is learnt from once.
4. Each text is scored whole, with the network's state carried from its first word on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast import session
from gaugecast.llm import recurrent, tables
from gaugecast.llm.words import TextBlock, blocks, mix, per_group, span_hashes

WORDS = 512  # that the network names itself, the end of a text included
KINDS = 16
HANDED_OUT = 1 << 18  # words whose counts every task gets, 5 MB
MARKS = 1 << 19
TURNS = 4
CHUNK = 4 << 20  # words that a task holds at once, or one text if that has more
COUNTED = 1 << 21
PARTS = 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_CODES = "row long, doc_id long, held_out boolean, turn int, n_tokens long, n_known long, known_log double, rare_log double, codes binary, others array<long>"
_COUNTS = "word long, kind int, n long"


def _words(block: TextBlock) -> tuple[TextBlock, np.ndarray, np.ndarray]:
    """The words of a block in lower case (A to Z only): their places, 64-bit hashes and kinds."""
    lower = TextBlock(_LOWER[block.data], block.offsets)
    lower.find_words()
    last = lower.data[lower.ends - 1].astype(np.uint64)
    previous = np.where(lower.ends - lower.starts > 1, lower.data[lower.ends - 2], 0).astype(np.uint64)
    kinds = (mix(last << np.uint64(8) | previous) >> np.uint64(60)).astype(np.int64) % KINDS
    return lower, span_hashes(lower.data, lower.starts, lower.ends).view(np.int64), kinds


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, kind, n`` over the texts that aren't held out; words are 64-bit hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> pa.RecordBatch:
            words, kinds = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(words)
            at = np.flatnonzero(np.diff(words[order], prepend=~words[order[:1]]))
            columns = [words[order][at], kinds[order][at].astype(np.int32), np.diff(at, append=len(words))]
            held.clear()
            return pa.record_batch([pa.array(c) for c in columns], names=["word", "kind", "n"])

        for batch in batches:
            for _, _, block in blocks(batch["text"]):
                _, words, kinds = _words(block)
                if len(words):
                    held.append((words, kinds))
                if sum(len(w) for w, _ in held) >= COUNTED:
                    yield counted()
        if held:
            yield counted()

    return docs.where("not held_out").select("text").mapInArrow(count, _COUNTS).groupBy("word", "kind").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Counts of frequent words, the codes of the most frequent ones, and totals."""

    def __init__(self, counts: DataFrame, texts: int):
        """``texts`` is how many training texts there are, each with one end."""
        frequent = counts.select("word", "n").orderBy(F.desc("n"), "word").limit(HANDED_OUT).toArrow()
        words, n = (np.asarray(frequent[c].combine_chunks()) for c in ("word", "n"))
        named = n[: WORDS - 1]
        self.size = len(named) + 1
        order = np.argsort(words)
        self.words = np.append(words[order], np.iinfo(np.int64).max)
        # Hashes are spread evenly, so few words lie between two of these marks.
        self.marks = np.searchsorted(self.words, np.arange(-MARKS // 2, MARKS // 2) * (2**64 // MARKS)).astype(np.int32)
        self.steps = int(np.diff(self.marks, append=len(words)).max())
        self.code = np.where(order < len(named), order + 1, -1).astype(np.int16)
        self.log = np.log10(n[order] + 0.1)
        self.end_log, self.ends_known = np.log10(texts + 0.1), int(texts > 0)

        by_kind, different = np.zeros(KINDS), np.zeros(KINDS)
        for kind, total, distinct in counts.groupBy("kind").agg(F.sum("n"), F.count("n")).collect():
            by_kind[kind], different[kind] = total, distinct
        self.tokens = int(by_kind.sum()) + texts
        self.distinct = int(different.sum()) + self.ends_known
        top = counts.join(counts.sparkSession.createDataFrame([(int(w),) for w in words[: len(named)]], "_word long"), F.col("word") == F.col("_word"))
        for kind, total, distinct in top.groupBy("kind").agg(F.sum("n"), F.count("n")).collect():
            by_kind[kind] -= total
            different[kind] -= distinct
        self.counts = np.concatenate([[texts], named, by_kind]).astype(float)
        self.kind_log = np.log10(by_kind + 0.1 * (different + 1))

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word in the arrays, and whether it is there."""
        at = self.marks[(words >> 64 - MARKS.bit_length() + 1) + MARKS // 2]
        behind = np.flatnonzero(self.words[at] < words)
        for _ in range(self.steps):
            at[behind] += 1
            behind = behind[self.words[at[behind]] < words[behind]]
        return at, self.words[at] == words


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.bincount(np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), values, len(offsets) - 1)


def _coded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as codes, with sums of its words' counts (see ``_CODES``)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for i, j, block in blocks(batch["text"]):
                found, words, kinds = _words(block)
                at, there = known.look_up(words)
                codes = np.full(len(words), -1, np.int16)
                log = np.zeros(len(words))
                codes[there], log[there] = known.code[at[there]], known.log[at[there]]
                rare = codes < 0
                codes[rare] = known.size + kinds[rare]
                codes = np.insert(codes, found.word_offsets[1:], recurrent.END)
                size = np.diff(found.word_offsets) + 1
                edges = np.concatenate([[0], np.cumsum(size)])
                others = np.concatenate([[0], np.cumsum(~there)])[found.word_offsets]
                columns = [
                    *(batch[c][i:j] for c in ("row", "doc_id", "held_out", "turn")),
                    pa.array(size),
                    pa.array(per_group(there, found.word_offsets) + known.ends_known),
                    pa.array(_sums(log, found.word_offsets) + known.end_log),
                    pa.array(_sums(np.where(rare, log, 0), found.word_offsets)),
                    pa.BinaryArray.from_buffers(pa.binary(), j - i, [None, pa.py_buffer((2 * edges).astype(np.int32)), pa.py_buffer(codes.astype("<i2"))]),
                    pa.ListArray.from_arrays(pa.array(others.astype(np.int32)), pa.array(words[~there])),
                ]
                yield pa.record_batch(columns, names=[c.split()[0] for c in _CODES.split(", ")])

    return docs.mapInArrow(run, _CODES)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Rows of about ``CHUNK`` codes together, with their codes and how many each row has."""
    held: list[pa.RecordBatch] = []

    def chunk() -> tuple[pa.Table, np.ndarray, np.ndarray]:
        rows = pa.Table.from_batches(held)
        codes = np.concatenate([np.frombuffer(x.as_py(), "<i2") for x in rows["codes"]]).astype(np.int64)
        return rows, codes, np.asarray(rows["n_tokens"].combine_chunks())

    size = 0
    for batch in batches:
        after = np.cumsum(np.asarray(batch["n_tokens"]))
        first = 0
        while first < batch.num_rows:
            done = after[first - 1] if first else 0
            end = max(first + 1, int(np.searchsorted(after, done + CHUNK - size, "right")))
            held.append(batch.slice(first, end - first))
            size += int(after[end - 1] - done)
            first = end
            if size >= CHUNK or first < batch.num_rows:
                yield chunk()
                held, size = [], 0
    if held:
        yield chunk()


def _learnt(texts: DataFrame, start: dict[str, np.ndarray], edges: np.ndarray) -> dict[str, np.ndarray]:
    """Parameters after all tasks have learnt from their texts, averaged by words."""
    shapes = {k: v.shape for k, v in start.items()}

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words, row = recurrent.Model(start, edges), 0, 0
        for rows, codes, _ in _chunks(batches):
            row = row or rows["row"][0].as_py() + 1
            model.learn(codes)
            words += len(codes)
        if words:
            flat = np.concatenate([v.ravel() for v in model.p.values()])
            parts = [p.tobytes() for p in np.array_split(flat, PARTS)]
            yield pa.record_batch([pa.array(range(PARTS), pa.int32()), pa.array([row] * PARTS), pa.array([words] * PARTS), parts], names=["part", "task", "words", "numbers"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        total: dict[int, int] = {}
        for batch in batches:
            for part, _, words, numbers in zip(*(c.to_pylist() for c in batch.columns)):
                sums[part] = sums.get(part, 0) + words * np.frombuffer(numbers, np.float32).astype(float)
                total[part] = total.get(part, 0) + words
        for part, numbers in sums.items():
            yield pa.record_batch([pa.array([part], pa.int32()), [(numbers / total[part]).astype(np.float32).tobytes()]], names=["part", "numbers"])

    found = texts.select("row", "n_tokens", "codes").mapInArrow(learn, "part int, task long, words long, numbers binary")
    # In a fixed order, so that sums agree between runs.
    averaged = found.repartition(PARTS, "part").sortWithinPartitions("part", "task").mapInArrow(average, "part int, numbers binary")
    parts = sorted(averaged.collect())  # one set of parameters, some 200 KB
    if not parts:
        return start
    flat = np.concatenate([np.frombuffer(p["numbers"], np.float32) for p in parts])
    cuts = np.cumsum([int(np.prod(s)) for s in shapes.values()])[:-1]
    return {k: v.reshape(s) for (k, s), v in zip(shapes.items(), np.split(flat, cuts))}


def text_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    ``docs`` needs ``doc_id`` and ``text``; the model learns from the rows for which
    ``held_out`` is false.  Tokens are words in lower case (A to Z only) and one end a text.
    ``n_known`` counts those seen in training, ``base_score`` is the text's log10 probability
    by word counts alone and ``score`` that of the network.  A null or blank text is an end
    alone; a null in ``held_out`` counts as held out.  Repeated rows are learnt from and scored
    as often as they occur.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(held_out, F.lit(True))
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))

    def stored(rows: DataFrame, name: str, schema: str, *partition: str) -> DataFrame:
        folder = session.run_folder(spark, name)
        rows.write.partitionBy(*partition).parquet(folder)
        return spark.read.schema(schema).parquet(folder)

    counts = stored(word_counts(docs), "word-counts", _COUNTS)
    vocabulary = Vocabulary(counts, docs.where("not held_out").count())
    turn = F.when(F.col("held_out"), -1).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(TURNS))).cast("int")
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", turn.alias("turn"), "text")
    texts = stored(_coded(numbered, vocabulary), "text-codes", _CODES, "turn")

    edges = recurrent.class_edges(vocabulary.counts[: vocabulary.size])
    learnt = recurrent.start_parameters(vocabulary.counts, edges)
    for turn in range(TURNS):
        learnt = _learnt(texts.where(F.col("turn") == turn), learnt, edges)

    size, kind_log = vocabulary.size, vocabulary.kind_log

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = recurrent.Model(learnt, edges)
        for rows, codes, lengths in _chunks(batches):
            found = model.log_probabilities(codes, lengths) / np.log(10)
            within = np.where(codes < size, 0, kind_log[np.maximum(codes - size, 0)])
            found += np.asarray(rows["rare_log"].combine_chunks()) - _sums(within, np.concatenate([[0], np.cumsum(lengths)]))
            for batch in rows.drop(["codes", "rare_log"]).append_column("network", pa.array(found)).combine_chunks().to_batches():
                yield batch

    names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "known_log"]
    scored = texts.select(*names, "rare_log", "codes").mapInArrow(score, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, known_log double, network double")
    others = texts.select(F.col("row").alias("_row"), F.explode("others").alias("_word"))
    seen = others.join(counts, F.col("_word") == F.col("word"), "left").groupBy("_row").agg(
        F.count("n").alias("_seen"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("_log")
    )
    joined = scored.join(seen, F.col("row") == F.col("_row"), "left")
    rest, total = F.coalesce("_log", F.lit(0.0)), float(np.log10(vocabulary.tokens + 0.1 * (vocabulary.distinct + 1)))
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("_seen", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("known_log") + rest - F.col("n_tokens") * total).alias("base_score"),
        (F.col("network") + rest).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents with a model of nine in ten of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return text_scores(tables.load(spark, data_dir, "documents"), held_out)
