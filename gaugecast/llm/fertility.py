"""Quality rules from how well a public vocabulary fits a text.

Prose in a language the vocabulary knows takes a steady number of characters for each
token; debris, tables of symbols and broken encodings don't.  Three measures are taken
of the tokens of each document: characters per token, the share of tokens that stand
for single bytes because no piece fits, and the entropy of the tokens.  A document is
rejected if a measure lies outside the band of its peers: documents of its language (or
of its script, where no language is given) and about its length.  Where these are few,
the nearest lengths join them, and for a rare language the documents of its script or of
the whole corpus take their place, so every document is judged.  Bands are quantiles over
all documents, so they follow the corpus and not a list of constants.

Short and highly repetitive documents fail two base rules before that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugecast import session
from gaugecast.llm import tables
from gaugecast.llm.encoding import BATCH_BYTES, UnitCache, gather, held
from gaugecast.llm.words import SEPARATOR, TextBlock, blocks, covered, mix, per_group, span_hashes, window_hashes

VOCABULARY = "piece_bpe_32k.model"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# How many half interquartile ranges a measure may lie from its peers' median.
REACH = {"chars_per_token": (6.0, 8.0), "entropy": (4.0, 8.0)}
MAX_BYTE_SHARE = 0.2
MIN_PEERS = 30  # documents that a band needs
STEP = 1000  # measures are compared in thousandths

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True

# First bytes of UTF-8 characters by script; Latin letters begin with the bytes before.
SCRIPTS = {"greek": (0xCE, 0xCF), "cyrillic": (0xD0, 0xD4), "semitic": (0xD6, 0xDD), "indic": (0xE0, 0xE0), "east_asian": (0xE3, 0xED)}
_SCRIPT = np.zeros(256, np.int8)
for _k, (_first, _last) in enumerate(SCRIPTS.values(), 1):
    _SCRIPT[_first : _last + 1] = _k
_SCRIPT_NAMES = np.array(["latin", *SCRIPTS], object)

MEASURES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "n_tokens": "long",
    "chars_per_token": "double",
    "byte_share": "double",
    "entropy": "double",
    "script": "string",
}


def _pieces(path: str) -> tuple[UnitCache, np.ndarray]:
    """This worker's cache of word pieces, and which pieces are single bytes."""

    def build() -> tuple[UnitCache, np.ndarray]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        single = np.array([model.is_byte(i) or model.is_unknown(i) for i in range(model.get_piece_size())])
        return UnitCache(lambda words: model.encode(words, num_threads=1)), single

    return held("pieces", path, build)


def _own(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one document."""
    return mix(hashes ^ mix(doc.astype(np.uint64), 7))


def repeated_lines(block: TextBlock) -> np.ndarray:
    """By document, its lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.union1d(breaks + 1, block.offsets[:-1])
    starts = starts[starts < len(block.data)]
    ends = np.concatenate([starts[1:], [len(block.data)]])[: len(starts)]
    ends = ends - (block.data[ends - 1] == 0x0A)
    wordy = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends = starts[wordy], ends[wordy]
    doc = np.searchsorted(block.offsets, starts, "right") - 1
    _, first = np.unique(_own(span_hashes(block.data, starts, ends), doc), return_index=True)
    return np.bincount(doc, minlength=block.docs) - np.bincount(doc[first], minlength=block.docs)


def repeated_words(block: TextBlock, words: np.ndarray, width: int = 3) -> np.ndarray:
    """By document, its words under windows of ``width`` words found there more than once."""
    at = np.flatnonzero(block.windows_inside(width))
    doc = np.searchsorted(block.word_offsets, at, "right") - 1
    _, group, size = np.unique(_own(window_hashes(words, width)[at], doc), return_inverse=True, return_counts=True)
    return per_group(covered(at[size[group] > 1], width, len(words)), block.word_offsets)


def _entropy(ids: np.ndarray, doc: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """By document, the entropy in bits of its token ids."""
    pairs = np.sort(doc.astype(np.int64) << 32 | ids)
    at = np.flatnonzero(np.diff(pairs, prepend=-1))
    runs = np.diff(at, append=len(pairs))
    owner = pairs[at] >> 32
    share = runs / counts[owner]
    return np.bincount(owner, -share * np.log2(share), len(counts))


def _measures(block: TextBlock, vocabulary: str) -> list[pa.Array]:
    block.find_words()
    words = span_hashes(block.data, block.starts, block.ends)
    inside = ~SEPARATOR[block.data]
    chars = per_group(inside & (block.data & 0xC0 != 0x80), block.offsets)
    packed = np.concatenate([[0], np.cumsum(block.ends - block.starts)])
    column = pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(packed), pa.py_buffer(block.data[inside]))
    distinct = column.dictionary_encode()
    cache, single = _pieces(vocabulary)
    slots = cache.look_up(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())[np.asarray(distinct.indices)]
    length = cache.length[slots]
    ids, counts = gather(cache.ids, cache.begin[slots], length), per_group(length, block.word_offsets)
    doc = np.repeat(np.arange(block.docs), counts)
    some = np.maximum(counts, 1)
    kinds = _SCRIPT[block.data]
    by_script = np.stack([per_group(kinds == k, block.offsets) for k in range(1, len(_SCRIPT_NAMES))])
    letters = per_group(block.data >= 0x41, block.offsets)
    foreign = 3 * by_script.max(axis=0) > letters  # such characters take two or three bytes each
    return [
        pa.array(x)
        for x in (
            np.diff(block.word_offsets),
            chars,
            per_group(_SYMBOL[block.data], block.offsets),
            repeated_lines(block),
            repeated_words(block, words),
            counts,
            chars / some,
            np.bincount(doc, single[ids], block.docs) / some,
            _entropy(ids, doc, counts),
            _SCRIPT_NAMES[np.where(foreign, by_script.argmax(axis=0) + 1, 0)],
        )
    ]


def measure(docs: DataFrame, vocabulary: str, prefix: str = "") -> DataFrame:
    """All columns of ``docs`` and the measures of its ``text``, named with ``prefix``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, block in blocks(batch["text"], BATCH_BYTES):
                own = batch.slice(i, j - i)
                yield pa.record_batch(own.columns + _measures(block, vocabulary), names=schema.names)

    schema = StructType(docs.schema.fields.copy())
    for name, kind in MEASURES.items():
        schema = schema.add(prefix + name, kind)
    return docs.mapInArrow(run, schema)


def bands(measured: DataFrame, language: str, script: str, length: str, columns: dict[str, tuple[float, float]]) -> DataFrame:
    """By language, script and length, the lowest and highest accepted value of each measure.

    Quartiles come from counts of values in thousandths, which Spark sums exactly, so
    reruns agree and a group of any size takes as many rows as it has distinct values.
    Peers are sought in the language, then the script, then the corpus: the first of them
    with enough documents gives those of the nearest lengths.
    """
    spark, group = measured.sparkSession, [language, script, length]
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("measure"), F.rint(F.col(c) * STEP).cast("long").alias("value")) for c in columns)))
    counts = measured.select(*group, values.alias("v")).groupBy(*group, "v.measure", "v.value").agg(F.count(F.lit(1)).alias("n"))
    folder = session.run_folder(spark, "fertility-values")
    counts.write.parquet(folder)
    counts = spark.read.schema(counts.schema).parquet(folder)

    circles = F.array(*(F.struct(F.lit(k).alias("circle"), name.alias("name")) for k, name in enumerate((F.col(language), F.col(script), F.lit("")))))
    inside = counts.withColumn("c", F.explode(circles)).groupBy("c.circle", "c.name", F.col(length).alias("from"), "measure", "value").agg(F.sum("n").alias("n"))
    sizes = inside.where(F.col("measure") == next(iter(columns))).groupBy("circle", "name", "from").agg(F.sum("n").alias("size"))
    pools = sizes.join(sizes.select("circle", "name", F.col("from").alias("to")), ["circle", "name"]).withColumn("away", F.abs(F.col("from") - F.col("to")))
    nearer = Window.partitionBy("circle", "name", "to").orderBy("away").rangeBetween(Window.unboundedPreceding, -1)
    pools = pools.withColumn("nearer", F.coalesce(F.sum("size").over(nearer), F.lit(0))).where(F.col("nearer") < MIN_PEERS)
    pooled = inside.join(pools.select("circle", "name", "from", "to"), ["circle", "name", "from"]).groupBy("circle", "name", "to", "measure", "value").agg(F.sum("n").alias("n"))

    peers = Window.partitionBy("circle", "name", "to", "measure")
    pooled = pooled.withColumn("below", F.sum("n").over(peers.orderBy("value"))).withColumn("total", F.sum("n").over(peers))
    quartile = [F.min(F.when(F.col("below") * 4 >= F.col("total") * k, F.col("value"))).alias(f"q{k}") for k in (1, 2, 3)]
    found = pooled.groupBy("circle", "name", "to", "measure").agg(*quartile, F.first("total").alias("total"))
    half = F.greatest((F.col("q3") - F.col("q1")) / 2, F.lit(1.0))
    edges = [
        F.max(F.when(F.col("measure") == c, F.col("q2") + sign * reach * half)).alias(f"{c}_{side}")
        for c, reaches in columns.items()
        for side, sign, reach in (("low", -1, reaches[0]), ("high", 1, reaches[1]))
    ]
    enough = (F.col("total") >= MIN_PEERS) | (F.col("circle") == 2)  # a small corpus is all there is to compare with
    found = found.where(enough).groupBy("circle", "name", F.col("to").alias(length)).agg(*edges)
    wanted = counts.select(*group).distinct().withColumn("c", F.explode(circles)).select(*group, "c.circle", "c.name")
    limits = [f"{c}_{side}" for c in columns for side in ("low", "high")]
    closest = wanted.join(found, ["circle", "name", length]).groupBy(*group).agg(F.min_by(F.struct(*limits), "circle").alias("limits"))
    return closest.select(*group, "limits.*")


def judge(docs: DataFrame, vocabulary: str) -> DataFrame:
    """All columns of ``docs``, the measures, ``base_failed`` and ``kept``.

    ``docs`` needs ``text``; ``lang`` is used where present.  Columns of ``docs`` keep
    their values: should one have the name of a measure, that measure is left out of the
    result.  Each row is judged, repeated ones alike; a null or empty text fails the base
    rules; an empty table gives no rows.  Measured rows are stored once in the shared
    folder, since the bands need all of them first.
    """
    spark = docs.sparkSession
    tables.limit_batches(spark)
    prefix = "_fit_"
    while any(c.lower().startswith(prefix) for c in docs.columns):
        prefix = "_" + prefix
    folder = session.run_folder(spark, "fertility")
    measured = measure(docs, vocabulary, prefix)
    measured.write.parquet(folder)
    measured = spark.read.schema(measured.schema).parquet(folder)

    own = {m: F.col(prefix + m) for m in MEASURES}
    failed = (own["n_words"] < MIN_WORDS) | (100 * own["n_repeat_words"] > MAX_REPEAT_PERCENT * own["n_words"])
    language = F.coalesce(F.lower(F.trim("lang")), own["script"]) if "lang" in docs.columns else own["script"]
    measured = measured.withColumns({prefix + "language": language, prefix + "length": F.floor(F.log2(own["n_words"]))})
    peers, compared = [prefix + "language", prefix + "script", prefix + "length"], {prefix + c: r for c, r in REACH.items()}
    limits = bands(measured.where(~failed), *peers, compared)
    joined = measured.join(limits, peers, "left")
    outside = own["byte_share"] > MAX_BYTE_SHARE
    for c in compared:
        value = F.rint(F.col(c) * STEP)
        outside = outside | F.coalesce(~value.between(F.col(f"{c}_low"), F.col(f"{c}_high")), F.lit(False))
    taken = {c.lower() for c in docs.columns}
    verdicts = {**own, "base_failed": failed, "kept": ~failed & ~outside}
    return joined.select(*(F.col(f"`{c}`") for c in docs.columns), *(v.alias(m) for m, v in verdicts.items() if m not in taken))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are fit for training, with the counts behind each verdict."""
    docs = tables.load(spark, data_dir, "documents").select("doc_id", "text", "lang")
    vocabulary = tables.tokenizer_file(VOCABULARY)
    return judge(docs, vocabulary).drop("text", "lang", "script")
