"""Near-duplicate documents by weighted similarity of their 5-word shingles.

A shingle weighs its count in the document times how rare it is among all documents, so
boilerplate that many texts share says little.  Improved consistent weighted sampling
draws samples of each document such that two documents agree in one with a probability
equal to their weighted Jaccard similarity.  Samples are banded: documents that agree in
a whole band are candidates, and exact similarities decide.

Documents with the same words are one text from the start, so a thousand copies cost as
much as one.  A band's members are first compared with its most central text, the one
that shares most bands with others, which links large groups of copies at one comparison
a member.  Where a band still holds texts of several groups, all its texts are compared by
their rarest shingles: two texts are similar only if they share one of those early enough
in the order of rarity, so pages that have just a template in common never meet, and no
similar pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast import session
from gaugecast.llm import sketch, tables
from gaugecast.llm.encoding import free_memory
from gaugecast.llm.groups import connected
from gaugecast.llm.words import U64, TextBlock, blocks, mix, span_hashes, window_hashes

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 4  # finds 99.8 % of pairs at 0.8, and more above
SAMPLES = BANDS * ROWS
SLACK = 1e-6  # for rounding, where weights are compared before the exact similarity
LIKELY = 0.5  # agreement of samples below which a pair at 0.8 is next to impossible

# What the commonest shingle weighs against the rarest.  Less would push large groups of
# near copies apart, since being copied makes their shingles common.
COMMON = 0.8

LOG2_BUCKETS = 20
_PART = 1 << 16
_CHUNK = 1 << 15


def _shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of a block's documents: document, hash and count, then word hashes."""
    block.find_words()
    words = span_hashes(block.data, block.starts, block.ends)
    at = np.flatnonzero(block.windows_inside(SHINGLE))
    doc = np.searchsorted(block.word_offsets, at, "right") - 1
    hashes = window_hashes(words, SHINGLE)[at]
    order = np.argsort(hashes ^ mix(doc.astype(U64), 7))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    counts = np.diff(first, append=len(order))
    by_doc = np.argsort(doc[first], kind="stable")
    return doc[first][by_doc], hashes[first][by_doc], counts[by_doc], words


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> U64(64 - LOG2_BUCKETS)).astype(np.int64)


class Rarity:
    """How rare shingles are: documents counted by hash bucket, a table of fixed size."""

    def __init__(self, weights: Broadcast):
        self.weights = weights

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        return self.weights.value[_bucket(hashes)]


def rarity(docs: DataFrame) -> Rarity:
    """Counts over all documents in how many of them each bucket's shingles occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        total, n = np.zeros(1 << LOG2_BUCKETS, np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for _, _, block in blocks(batch["text"]):
                total += np.bincount(_bucket(_shingles(block)[1]), minlength=len(total))
        free_memory()
        parts = total.astype(np.uint32).reshape(-1, _PART)
        yield pa.record_batch([pa.array([-1, *range(len(parts))], pa.int32()), pa.array([np.array([n]).tobytes(), *(p.tobytes() for p in parts)], pa.binary())], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64 if part < 0 else np.uint32).astype(np.int64)
        if sums:
            yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["part", "counts"])

    schema = "part int, counts binary"
    found = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    parts = {r["part"]: np.frombuffer(r["counts"], np.int64) for r in found.collect()}  # 8 MB at any size of the corpus
    n = int(parts.pop(-1, np.zeros(1))[0])
    counts = np.concatenate([parts[k] for k in sorted(parts)]) if parts else np.zeros(1 << LOG2_BUCKETS)
    weights = np.log1p(max(n, 1) / np.maximum(counts, 1))
    weights = (COMMON + (1 - COMMON) * weights / weights.max()).astype(np.float32)
    return Rarity(docs.sparkSession.sparkContext.broadcast(weights))


def draw(doc: np.ndarray, hashes: np.ndarray, weights: np.ndarray, docs: int) -> np.ndarray:
    """Consistent weighted samples: one row a document, one 32-bit sample a column.

    Each shingle and sample have random numbers of their own.  They make a step width
    that rounds the shingle's weight, and a race that heavier shingles win more often; the
    sample is the winner together with its rounded weight.
    """
    out = np.zeros((docs, SAMPLES), np.uint32)
    starts = np.flatnonzero(np.diff(doc, prepend=-1))
    owners = doc[starts]
    best = np.full(docs, 2**64 - 1, U64)
    edges = [*range(0, len(doc), _CHUNK), len(doc)]
    log_weights = np.log(weights.astype(np.float32))
    for k in range(SAMPLES):
        best[:] = 2**64 - 1
        for a, b in zip(edges[:-1], edges[1:]):
            random = mix(hashes[a:b], k + 101)
            uniform = [((random >> U64(s)) & U64(0xFFFF)).astype(np.float32) * np.float32(2**-16) + np.float32(2**-17) for s in (0, 16, 32, 48)]
            width = -np.log(uniform[0] * uniform[1])
            shift = ((random * U64(0x9E3779B97F4A7C15)) >> U64(40)).astype(np.float32) * np.float32(2**-24)
            level = np.floor(log_weights[a:b] / width + shift)
            race = np.log(-np.log(uniform[2] * uniform[3])) - width * (level - shift + 1)
            bits = race.view(np.uint32)
            ordered = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31))  # floats in the order of integers
            sample = (random ^ (level.astype(np.int64).view(U64) * U64(0xD1B54A32D192ED03))) >> U64(13) & U64(0xFFFFFFFF)
            key = ordered.astype(U64) << U64(32) | sample
            i, j = np.searchsorted(starts, a, "right") - 1, np.searchsorted(starts, b)
            at = np.maximum(starts[i:j], a) - a
            np.minimum.at(best, owners[i:j], np.minimum.reduceat(key, at))
        out[:, k] = best & U64(0xFFFFFFFF)
    return out


def _sketches(docs: DataFrame, rare: Rarity) -> DataFrame:
    """``doc_id, node, check, samples, bands`` for every row; equal words give an equal node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        for batch in batches:
            ids = np.asarray(batch["doc_id"].fill_null(0)).astype(U64)
            for i, j, block in blocks(batch["text"]):
                doc, hashes, counts, words = _shingles(block)
                samples = draw(doc, hashes, counts * rare(hashes), block.docs)
                n = np.diff(block.word_offsets)
                sums = [np.concatenate([np.zeros(1, U64), np.cumsum(mix(words * U64(2) + U64(1), s) * _places(block), dtype=U64)]) for s in (3, 5)]
                whole = [mix(np.diff(s[block.word_offsets]) + n.astype(U64)) for s in sums]
                whole[0] = np.where(n > 0, whole[0], mix(ids[i:j], 9))  # blank texts are nobody's copies
                bands = [mix(window_hashes_rows(samples[:, b * ROWS : (b + 1) * ROWS]), b + 1) for b in range(BANDS)]
                sized = n >= SHINGLE
                offsets = np.concatenate([[0], np.cumsum(np.where(sized, BANDS, 0))]).astype(np.int32)
                yield pa.record_batch(
                    [
                        batch["doc_id"][i:j],
                        *(pa.array(w.view(np.int64)) for w in whole),
                        pa.array([s.tobytes() for s in samples], pa.binary()),
                        pa.ListArray.from_arrays(offsets, pa.array(np.stack(bands, 1)[sized].reshape(-1).view(np.int64))),
                    ],
                    names=["doc_id", "node", "check", "samples", "bands"],
                )
        free_memory()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, node long, check long, samples binary, bands array<long>")


def _places(block: TextBlock) -> np.ndarray:
    """An odd number for each word by its place in its document, so that order counts."""
    place = np.arange(len(block.starts)) - np.repeat(block.word_offsets[:-1], np.diff(block.word_offsets))
    return mix(place.astype(U64), 1) | U64(1)


def window_hashes_rows(samples: np.ndarray) -> np.ndarray:
    """One hash for each row of a few samples."""
    out = np.zeros(len(samples), U64)
    for column in samples.T:
        out = mix(out + column.astype(U64) + U64(1))
    return out


def _agreeing(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``a, b`` whose samples agree often enough, with ``agreement``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(-1, SAMPLES) for c in ("left", "right"))
            share = (left == right).mean(axis=1)
            found = pa.record_batch([batch["a"], batch["b"], pa.array(share)], names=["a", "b", "agreement"])
            yield found.filter(pa.array(share >= LIKELY))

    sides = [texts.select(F.col("node").alias(f"_{k}"), F.col("samples").alias(n)) for k, n in (("a", "left"), ("b", "right"))]
    joined = pairs.join(sides[0], F.col("a") == F.col("_a")).join(sides[1], F.col("b") == F.col("_b"))
    return joined.select("a", "b", "left", "right").mapInArrow(run, "a long, b long, agreement double")


def similar(pairs: DataFrame, texts: DataFrame, rare: Rarity, least: float = SIMILARITY) -> DataFrame:
    """Pairs ``a, b`` of ``texts`` (``node, text``) whose weighted Jaccard similarity is enough."""

    def own(column: pa.Array, first: int, end: int) -> tuple[np.ndarray, ...]:
        parts = [(doc + i, hashes, counts) for i, _, block in blocks(column[first:end], 1 << 40) for doc, hashes, counts, _ in [_shingles(block)]]
        doc, hashes, counts = parts[0]
        return doc, hashes ^ mix(doc.astype(U64), 7), counts, rare(hashes).astype(np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 128):
                j = min(i + 128, batch.num_rows)
                (doc_a, key_a, n_a, w_a), (doc_b, key_b, n_b, w_b) = (own(batch[c], i, j) for c in ("left", "right"))
                _, at_a, at_b = np.intersect1d(key_a, key_b, return_indices=True)
                both = np.bincount(doc_a[at_a], np.minimum(n_a[at_a], n_b[at_b]) * w_a[at_a], j - i)
                all_ = np.bincount(doc_a, n_a * w_a, j - i) + np.bincount(doc_b, n_b * w_b, j - i) - both
                yield pa.record_batch([batch["a"][i:j], batch["b"][i:j]], names=["a", "b"]).filter(pa.array(both >= least * all_))

    sides = [texts.select(F.col("node").alias(f"_{k}"), F.col("text").alias(n)) for k, n in (("a", "left"), ("b", "right"))]
    joined = pairs.join(sides[0], F.col("a") == F.col("_a")).join(sides[1], F.col("b") == F.col("_b"))
    return joined.select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def _rarest(texts: DataFrame, rare: Rarity, least: float = SIMILARITY) -> DataFrame:
    """``node, shingle, before, weight``: the rarest shingles of each text that others may have too.

    ``before`` is the weight of the text's rarer shingles and ``weight`` that of all.  The
    rarest shingle that two texts share bounds what they have in common, see ``_may_agree``.
    """

    def first(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        for i, _, block in blocks(column):
            doc, hashes, counts, _ = _shingles(block)
            rarity_of = rare(hashes)
            order = np.lexsort((hashes, -rarity_of, doc))
            doc, hashes, own = doc[order], hashes[order], (counts * rarity_of.astype(np.float64))[order]
            weight = np.bincount(doc, own, block.docs)
            sums = np.cumsum(own) - own
            starts = np.flatnonzero(np.diff(doc, prepend=-1))
            before = sums - np.repeat(sums[starts], np.diff(starts, append=len(doc)))
            early = before <= (1 - least + SLACK) * weight[doc]
            yield doc[early] + i, hashes[early], before[early], weight[doc[early]]

    shared = sketch.repeat_filter(texts.select("text"), lambda batch: (found[1] for found in first(batch["text"])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, hashes, before, weight in first(batch["text"]):
                some = shared.may_repeat(hashes)
                columns = [batch["node"].take(pa.array(doc[some])), *(pa.array(x[some]) for x in (hashes.view(np.int64), before, weight))]
                yield pa.record_batch(columns, names=["node", "shingle", "before", "weight"])

    return texts.select("node", "text").mapInArrow(run, "node long, shingle long, before double, weight double")


def _may_agree(a: str, b: str, least: float = SIMILARITY) -> Column:
    """Whether two texts can be similar if the shingle of these rows is the rarest they share."""
    common = F.least(F.col(f"{a}.weight") - F.col(f"{a}.before"), F.col(f"{b}.weight") - F.col(f"{b}.before"))
    return common >= (least / (1 + least) - SLACK) * (F.col(f"{a}.weight") + F.col(f"{b}.weight"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, group_id, group_size, kept`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``.  Documents whose similarity is 0.8 or more are
    linked, linked documents form a group named for its smallest id, and that document is
    kept.  Texts with the same words are copies even when shorter than a shingle; null and
    blank texts are in no group with others.  Rows that repeat an id and its text share
    their verdict.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    tables.limit_batches(spark)
    docs = docs.select("doc_id", "text")

    def stored(df: DataFrame, name: str) -> DataFrame:
        folder = session.run_folder(spark, name)
        df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    rare = rarity(docs)
    rows = stored(_sketches(docs, rare), "samples")
    # One row for each distinct text, under the smallest id that has it.
    firsts = rows.groupBy("node", "check").agg(F.min("doc_id").alias("first"))
    distinct = rows.join(firsts.withColumnsRenamed({"node": "_n", "check": "_c"}), (F.col("node") == F.col("_n")) & (F.col("check") == F.col("_c")) & (F.col("doc_id") == F.col("first")))
    distinct = stored(distinct.dropDuplicates(["node", "check"]).select("node", "doc_id", "samples", "bands"), "distinct-texts")
    banded = stored(distinct.select("node", F.explode("bands").alias("band")), "bands")
    crowds = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = banded.join(crowds, "band")
    degrees = members.groupBy("node").agg(F.sum("size").alias("degree"))
    members = stored(members.select("band", "node").join(degrees, "node"), "candidates")
    samples = distinct.join(members.select(F.col("node").alias("_m")).distinct(), F.col("node") == F.col("_m"), "left_semi")
    samples = stored(samples.select("node", "doc_id", "samples"), "candidate-samples")
    wanted = sketch.membership(samples.select("doc_id"))

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(wanted.may_repeat(np.asarray(batch["doc_id"].fill_null(0)).view(U64))))

    texts = docs.mapInArrow(some, "doc_id long, text string").join(samples.select(F.col("doc_id").alias("_id"), "node"), F.col("doc_id") == F.col("_id"))
    texts = stored(texts.dropDuplicates(["node"]).select("node", "text"), "candidate-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        return stored(similar(_agreeing(pairs.distinct(), samples).select("a", "b"), texts, rare), "similar")

    def in_groups(table: DataFrame, links: DataFrame) -> DataFrame:
        """``table`` with the ``root`` of each node's group so far."""
        groups = connected(links).withColumnRenamed("node", "_node")
        return table.join(groups, F.col("node") == F.col("_node"), "left").withColumn("root", F.coalesce("root", "node")).drop("_node")

    def centres(table: DataFrame, key: str, *more: str) -> DataFrame:
        """By ``key``, its most central text as ``hub``, where it has several texts."""
        hub = F.max(F.struct("degree", "node", *more))
        return table.groupBy(key).agg(hub.alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col(key).alias("_key"), "hub")

    # Each band's texts meet its most central one.
    members = members.join(centres(members, "band"), F.col("band") == F.col("_key")).where("node != hub.node")
    members = stored(members.select("band", "node", "degree", F.col("hub.node").alias("hub")), "candidates")
    links = linked(members.select(F.col("node").alias("a"), F.col("hub").alias("b")))

    # What is left are pairs within a band whose texts, apart from that one, are of several groups.
    members = stored(in_groups(members.drop("hub"), links), "candidates")
    mixed = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("band")
    left = stored(members.join(mixed, "band", "left_semi").select("node", "degree").distinct(), "open-texts")
    if not left.isEmpty():
        shingles = _rarest(stored(texts.join(left, "node", "left_semi"), "open-texts"), rare)
        shingles = stored(shingles.join(left, "node"), "rarest-shingles")
        # Again first with the most central text, so that groups of copies are one before all others meet.
        near = shingles.join(centres(shingles, "shingle", "before", "weight"), F.col("shingle") == F.col("_key")).where("node != hub.node")
        near = near.select(F.struct("node", "before", "weight").alias("x"), F.col("hub").alias("y")).where(_may_agree("x", "y"))
        links = links.unionByName(linked(near.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))))
        shingles = stored(in_groups(shingles, links), "rarest-shingles")
        apart = shingles.join(centres(shingles, "shingle", "root"), F.col("shingle") == F.col("_key")).where("root != hub.root").drop("_key", "hub")
        met = apart.alias("x").join(shingles.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") != F.col("y.root")) & _may_agree("x", "y"))
        links = links.unionByName(linked(met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))))
    groups = connected(links).withColumnRenamed("node", "_node")

    grouped = rows.select("doc_id", "node", "check").join(groups, F.col("node") == F.col("_node"), "left")
    grouped = stored(grouped.select("doc_id", F.coalesce("root", "node").alias("root")), "grouped")
    named = grouped.groupBy("root").agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")).withColumnRenamed("root", "_root")
    found = grouped.join(named, F.col("root") == F.col("_root"))
    return found.select("doc_id", "group_id", "group_size", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, each with the one that stays."""
    return near_duplicates(tables.load(spark, data_dir, "documents"))
