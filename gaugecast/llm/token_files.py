"""Token ids of a corpus in fixed-width binary files.

Ids are stored in the fewest bits that hold the largest id of the vocabulary.  A file
holds the ids of consecutive documents, in blocks of 4,096 ids that each begin at a
whole byte, so any block can be found by its offset and unpacked with array operations
alone.  Layout, little-endian:

    packed blocks | block offsets (int64) | id count after each document (int64)
    | document ids (int64) | which ids are null (int8) | footer of seven int64:
    version, bits per id, ids, documents, blocks, reserved, reserved
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugecast import session
from gaugecast.llm import tables
from gaugecast.llm.encoding import BATCH_BYTES, Encoder, encoder
from gaugecast.llm.files import committed, one_task_each, shared
from gaugecast.llm.words import blocks

VOCABULARY = "word_bpe_49k.json"
END = 1

BLOCK_IDS = 4096
READ_IDS = 1 << 20
_FOOTER = 7


def bits_for(largest: int) -> int:
    """The fewest bits that hold every id up to ``largest``."""
    return max(1, int(largest).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Packs ids back to back; the last block is filled up with zeros."""
    rows = np.zeros(-(-len(ids) // BLOCK_IDS) * BLOCK_IDS, np.uint64)
    rows[: len(ids)] = ids
    rows = rows.reshape(-1, 64)  # 64 ids fill ``bits`` whole 64-bit numbers
    out = np.zeros((len(rows), bits), np.uint64)
    for k in range(64):
        at, shift = divmod(k * bits, 64)
        out[:, at] |= rows[:, k] << np.uint64(shift)
        if shift + bits > 64:
            out[:, at + 1] |= rows[:, k] >> np.uint64(64 - shift)
    return out.astype("<u8").tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """The ids of whole blocks."""
    packed = np.frombuffer(data, "<u8").reshape(-1, bits)
    out = np.empty((len(packed), 64), np.uint64)
    for k in range(64):
        at, shift = divmod(k * bits, 64)
        out[:, k] = packed[:, at] >> np.uint64(shift)
        if shift + bits > 64:
            out[:, k] |= packed[:, at + 1] << np.uint64(64 - shift)
    return (out & np.uint64((1 << bits) - 1)).astype(np.uint32).reshape(-1)


class TokenFile:
    """Random access to one file."""

    def __init__(self, path: str):
        store, path = shared(path)
        self.file = store.open_input_file(path)
        size = self.file.size()
        _, self.bits, self.n_ids, self.n_docs, self.n_blocks, _, _ = map(int, self._numbers(size - 8 * _FOOTER, _FOOTER))
        at = size - 8 * _FOOTER - self.n_docs * 17 - 8 * self.n_blocks
        self.block_offsets = self._numbers(at, self.n_blocks)
        self.ends = self._numbers(at + 8 * self.n_blocks, self.n_docs)
        self.doc_ids = self._numbers(at + 8 * (self.n_blocks + self.n_docs), self.n_docs)
        self.null_ids = np.frombuffer(self.file.read_at(self.n_docs, at + 8 * (self.n_blocks + 2 * self.n_docs)), np.int8) > 0

    def _numbers(self, at: int, n: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at(8 * n, at), "<i8")

    def ids(self, first: int, end: int) -> np.ndarray:
        """Ids ``first`` to ``end`` of the file, reading only the blocks that hold them."""
        if first >= end:
            return np.zeros(0, np.uint32)
        a, b = first // BLOCK_IDS, -(-end // BLOCK_IDS)
        begin = int(self.block_offsets[a])
        data = self.file.read_at((b - a) * BLOCK_IDS * self.bits // 8, begin)
        return unpack(data, self.bits)[first - a * BLOCK_IDS : end - a * BLOCK_IDS]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Runs of whole documents of about a million ids: first, end, their ids."""
        starts = np.concatenate([[0], self.ends])
        i = 0
        while i < self.n_docs:
            j = max(i + 1, int(np.searchsorted(self.ends, starts[i] + READ_IDS, "right")))
            yield i, j, self.ids(int(starts[i]), int(starts[j]))
            i = j


def _write(batches: Iterator[pa.RecordBatch], stream, codes: Encoder, bits: int, end: int) -> tuple[int, int]:
    rest, total, written = np.zeros(0, np.uint32), 0, 0
    ends, names, nulls = [], [], []
    for batch in batches:
        names.append(np.asarray(batch["doc_id"].fill_null(0)))
        nulls.append(np.asarray(batch["doc_id"].is_null()).astype(np.int8))
        for _, _, block in blocks(batch["text"], BATCH_BYTES):
            ids, counts = codes.ids(block)
            after = np.cumsum(counts)
            ids = np.insert(ids, after, end)
            ends.append(total + after + np.arange(1, len(after) + 1))
            total += len(ids)
            rest = np.concatenate([rest, ids])
            whole = len(rest) // BLOCK_IDS * BLOCK_IDS
            stream.write(pack(rest[:whole], bits))
            written, rest = written + whole // BLOCK_IDS, rest[whole:]
    if len(rest):
        stream.write(pack(rest, bits))
        written += 1
    docs = sum(map(len, ends))
    stream.write((np.arange(written, dtype="<i8") * (BLOCK_IDS * bits // 8)).tobytes())
    for parts, kind in ((ends, "<i8"), (names, "<i8"), (nulls, np.int8)):
        for part in parts:
            stream.write(part.astype(kind).tobytes())
    stream.write(np.array([1, bits, total, docs, written, 0, 0], "<i8").tobytes())
    return total, docs


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end: int = END) -> DataFrame:
    """Encodes all texts in ascending ``doc_id`` order into files below ``folder``.

    Returns the manifest, ``shard, path, n_ids, n_docs, start``, where ``start`` counts
    the ids in all files before; files that it doesn't name don't belong to the corpus.
    Each document ends with the id ``end``, so a null or empty text has that id alone.
    Null ids come first, and rows of one id are ordered by text.  An empty table gives
    an empty manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        codes, shard = encoder(vocabulary), TaskContext.get().partitionId()
        path = f"{folder}/ids-{shard:06d}.bin"

        def all_batches() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        with committed(path) as stream:
            total, docs = _write(all_batches(), stream, codes, bits_for(max(codes.size - 1, end)), end)
        yield pa.record_batch([[shard], [path], [total], [docs]], names=["shard", "path", "n_ids", "n_docs"])

    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = "shard long, path string, n_ids long, n_docs long"
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return spark.read.schema(schema).parquet(f"{folder}/manifest").withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Each document as stored: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers its ids as
    little-endian 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                file = TokenFile(path)
                for i, j, ids in file.documents():
                    ends = file.ends[i:j]
                    starts = np.concatenate([[file.ends[i - 1] if i else 0], ends[:-1]])
                    data, at = memoryview(ids.astype("<u4").tobytes()), 4 * (starts - starts[0])
                    sums = [zlib.crc32(data[a : a + 4 * n]) for a, n in zip(at.tolist(), (ends - starts).tolist())]
                    yield pa.record_batch(
                        [pa.array(file.doc_ids[i:j], mask=file.null_ids[i:j]), pa.array(starts + start), pa.array(ends - starts), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    files = manifest.select("path", "start", "shard")
    return one_task_each(files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents for training, and reads them back."""
    docs = tables.load(spark, data_dir, "documents")
    manifest = write_token_files(docs, tables.tokenizer_file(VOCABULARY), session.run_folder(spark, "token-ids"))
    return read_token_files(manifest)
