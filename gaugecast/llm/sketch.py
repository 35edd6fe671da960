"""Count-min sketches made per partition, merged by Spark and handed to every task.

The sketch answers one question about a 64-bit hash: may it occur twice or more in
the whole corpus?  Its counters saturate at two, so a merged sketch is one bit per
cell.  It can say yes for a hash that occurs once, never no for one that repeats.
It is counted in ``2**log2_cells`` cells a row, which doesn't follow the corpus: over more
text than they suit it lets more through, and callers stay right but do more exact work.
Where few cells repeat, neighbours are joined before the sketch is handed out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gaugecast.llm.words import U64, mix

ROWS = 2
LOG2_CELLS = 27  # a row; 32 MB for both rows once merged
BLOCK = 1 << 16
FLUSH = 4 << 20
SPARSE = 32  # cells that a repeated one should have around it when neighbours are joined

_PARTS = pa.schema([("block", pa.int32()), ("seen", pa.binary()), ("repeated", pa.binary())])
_MERGED = pa.schema([("block", pa.int32()), ("cells", pa.binary())])


def _cells(hashes: np.ndarray, row: int, log2_cells: int) -> np.ndarray:
    return (mix(hashes, row + 11) >> U64(64 - log2_cells)).astype(np.uint32)


def _parts(hashes: np.ndarray, log2_cells: int) -> Iterator[pa.RecordBatch]:
    """One partition's counters, by block of cells: cells hit, and cells hit twice or more."""
    per_row = (1 << log2_cells) // BLOCK
    for row in range(ROWS):
        cells = np.sort(_cells(hashes, row, log2_cells))
        new = np.ones(len(cells), bool)
        new[1:] = cells[1:] != cells[:-1]
        again = np.zeros(len(cells), bool)
        again[:-1] = new[:-1] & ~new[1:]
        columns = []
        for own in (cells[new], cells[again]):
            edges = np.searchsorted(own, np.arange(per_row + 1, dtype=np.uint64) * BLOCK)
            low = (own & np.uint32(BLOCK - 1)).astype(np.uint16)
            columns.append([low[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])])
        full = [k for k in range(per_row) if columns[0][k]]
        yield pa.record_batch(
            [pa.array([row * per_row + k for k in full], pa.int32()), *(pa.array([c[k] for k in full], pa.binary()) for c in columns)],
            schema=_PARTS,
        )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges parts that come ordered by block, so that a task holds one block at a time."""
    parts = (part for batch in batches for part in zip(*(c.to_pylist() for c in batch.columns)))
    for block, own in groupby(parts, itemgetter(0)):
        seen, twice = np.zeros(BLOCK, bool), np.zeros(BLOCK, bool)
        for _, once, again in own:
            cells = np.frombuffer(once, np.uint16)
            twice[cells[seen[cells]]] = True
            twice[np.frombuffer(again, np.uint16)] = True
            seen[cells] = True
        if twice.any():
            places = np.flatnonzero(twice).astype(np.uint16)
            cells = places.tobytes() if 2 * len(places) < BLOCK // 8 else np.packbits(twice).tobytes()
            yield pa.record_batch([pa.array([block], pa.int32()), pa.array([cells], pa.binary())], schema=_MERGED)


def _joined(bits: np.ndarray, log2_cells: int) -> tuple[np.ndarray, int]:
    """A row of cells with neighbours joined for as long as most stay empty."""
    repeated = int(np.bitwise_count(bits).sum())
    fewer = max(0, min(log2_cells - 16, log2_cells - (SPARSE * repeated).bit_length()))
    if fewer < 3:
        return bits, log2_cells
    return np.packbits(bits.reshape(-1, 1 << fewer - 3).any(axis=1)), log2_cells - fewer


class RepeatFilter:
    """The merged sketch, shared with all tasks in compressed form."""

    def __init__(self, spark: SparkSession, bits: np.ndarray, log2_cells: int):
        rows = [_joined(row, log2_cells) for row in bits]
        self.sizes = [(size, len(row)) for row, size in rows]
        self.packed = spark.sparkContext.broadcast([pa.compress(row.tobytes(), "zstd", asbytes=True) for row, _ in rows])
        self.rows: list[np.ndarray] | None = None

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        if self.rows is None:  # once a task
            self.rows = [np.frombuffer(pa.decompress(data, n, "zstd"), np.uint8) for data, (_, n) in zip(self.packed.value, self.sizes)]
        out = np.ones(len(hashes), bool)
        for row, (bits, (log2_cells, _)) in enumerate(zip(self.rows, self.sizes)):
            cells = _cells(hashes, row, log2_cells)
            out &= (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 > 0
        return out

    def drop(self) -> None:
        """Frees the copies of all executors, once no task needs the sketch any more."""
        self.packed.destroy()


def repeat_filter(
    rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], log2_cells: int = LOG2_CELLS
) -> RepeatFilter:
    """Sketches the hashes that ``hashes_of`` finds in each Arrow batch of ``rows``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for hashes in hashes_of(batch):
                held.append(hashes)
                if sum(map(len, held)) >= FLUSH:
                    yield from _parts(np.concatenate(held), log2_cells)
                    held = []
        if held:
            yield from _parts(np.concatenate(held), log2_cells)

    parts = rows.mapInArrow(build, "block int, seen binary, repeated binary")
    merged = parts.repartition("block").sortWithinPartitions("block").mapInArrow(_merge, "block int, cells binary")
    bits = np.zeros((ROWS, (1 << log2_cells) // 8), np.uint8)
    per_row = (1 << log2_cells) // BLOCK
    for block, cells in merged.collect():  # at most as large as the fixed sketch
        row, at = divmod(block, per_row)
        own = bits[row, at * BLOCK // 8 : (at + 1) * BLOCK // 8]
        if len(cells) == BLOCK // 8:
            own[:] = np.frombuffer(cells, np.uint8)
        else:
            flags = np.zeros(BLOCK, bool)
            flags[np.frombuffer(cells, np.uint16)] = True
            own[:] = np.packbits(flags)
    return RepeatFilter(rows.sparkSession, bits, log2_cells)


def membership(ids: DataFrame, log2_cells: int = LOG2_CELLS) -> RepeatFilter:
    """A filter that ``may_repeat`` every id of a one-column table of longs, and few others.

    It spares a shuffle of large rows when only some of them have a partner.
    """

    def twice(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield np.repeat(np.asarray(batch.column(0).drop_null()).view(U64), 2)

    return repeat_filter(ids, twice, log2_cells)
