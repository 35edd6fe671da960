"""Vectorised splitting and hashing of texts inside Arrow batches.

Texts are handled as one UTF-8 byte array with document offsets.  Separators are
ASCII, so cutting at them never cuts a character.  Hashes are polynomial in 64-bit
arithmetic over randomised byte values, then mixed; equal strings always get equal
hashes, on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
BLOCK_BYTES = 512 << 10  # a block's arrays take some 60 times as much
PIECE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on all input bits."""
    x = x ^ U64((seed * 0xD1B54A32D192ED03) & (2**64 - 1))
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE)) | U64(1)
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**n`` modulo 2**64, kept between calls."""
    have = _tables.get(base)
    if have is None or len(have) <= n:
        steps = np.full(max(n + 1, PIECE_BYTES // 4), base, U64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=U64)
        if len(have) <= 2 * PIECE_BYTES:
            _tables[base] = have
    return have[: n + 1]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, U64)
    np.cumsum(values * _powers(_BASE, len(values))[:-1], dtype=U64, out=out[1:])
    return out


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings ``data[starts[i]:ends[i]]``; spans ascend and don't overlap."""
    out = np.empty(len(starts), U64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE_BYTES, "right")))
        lo = starts[i]
        sums = _prefix_sums(_BYTE_VALUES[data[lo : ends[j - 1]]])
        a, b = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = (sums[b] - sums[a]) * _powers(_INVERSE, int(a[-1]))[a] + (b - a).astype(U64)
        i = j
    return mix(out)


def span_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hashes of byte strings that may overlap; ``seed`` gives independent ones."""
    if not len(starts):
        return np.empty(0, U64)
    sums = _prefix_sums((mix(_BYTE_VALUES, seed) if seed else _BYTE_VALUES)[data])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts], seed)


def window_hashes(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values (64-bit hashes of words, say)."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, U64)
    sums = _prefix_sums(mix(values, seed) if seed else values)
    return mix((sums[width:] - sums[:-width]) * _powers(_INVERSE, n)[:n], seed)


def sliding(op: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``op`` (minimum or maximum) over every run of ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = op(values[:-size], values[size:]) if len(values) > size else values[:0]
        size *= 2
    rest = width - size
    if rest:
        values = op(values[:-rest], values[rest:]) if len(values) > rest else values[:0]
    return values


class TextBlock:
    """Some whole texts as bytes, with the places of their words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self.docs = len(offsets) - 1

    def find_words(self, separator: np.ndarray = SEPARATOR) -> None:
        """Sets ``starts`` and ``ends`` of all words and ``word_offsets`` by document."""
        n = len(self.data)
        inside = ~separator[self.data]
        edge = np.zeros(n + 1, bool)  # a word begins or ends before this byte
        edge[1:n] = inside[1:] != inside[:-1]
        first, last = inside.copy(), inside.copy()
        first[1:] &= edge[1:n]
        last[:-1] &= edge[1:n]
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.word_offsets = np.searchsorted(self.starts, self.offsets)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """By document, how many of its bytes are flagged."""
        return per_group(flags, self.offsets)

    def windows_inside(self, width: int) -> np.ndarray:
        """Which runs of ``width`` words of the block lie within one document."""
        n = len(self.starts) - width + 1
        if n <= 0:
            return np.zeros(0, bool)
        ok = np.ones(n, bool)
        cuts = np.unique(self.word_offsets[1:-1])
        for back in range(1, width):
            at = cuts - back
            ok[at[(at >= 0) & (at < n)]] = False
        return ok


def per_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``offsets``."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, dtype=np.int64, out=sums[1:])
    return np.diff(sums[offsets])


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a run of ``width`` beginning at one of ``starts``."""
    change = np.zeros(n + 1, np.int32)
    change[starts] += 1  # starts are distinct, and so are the ends
    change[starts + width] -= 1
    return np.cumsum(change[:-1]) > 0


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of an Arrow column and their offsets; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, TextBlock]]:
    """Splits a column into runs of whole texts of about ``size`` bytes: first, end, block."""
    data, offsets = text_bytes(column)
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, j, TextBlock(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j
