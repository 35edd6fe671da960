"""Finding benchmark items in documents, small edits included.

An item with an error budget of ``e`` edits is cut into ``e + 1`` pieces.  Wherever a
document holds the item with at most ``e`` edits, at least one piece is there unchanged.
So one search for all pieces finds every place worth a look, and Myers' bit-parallel
edit distance decides there.  Texts are compared in lower case with single spaces.

Short items have no budget.  They count where they stand as words of their own, or
anywhere in scripts that don't set words apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from gaugecast.llm import tables

ERROR_RATE = 0.05  # edits for each character of an item
BLOCK_CHARS = 16 << 20

_SPACES = re.compile(r"\s+")
_SPACED = regex.compile(r"[\w--[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]]", regex.VERSION1)


def normal(text: str | None) -> str:
    return _SPACES.sub(" ", text or "").strip().lower()


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """An item in ``errors + 1`` pieces of about equal length, each with its place."""
    edges = [len(item) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(edges[:-1], edges[1:])]


def closest(pattern: str, text: str) -> tuple[int, int]:
    """The fewest edits between ``pattern`` and any part of ``text``, and where that part ends.

    All rows of the edit table's column are kept as bits of two integers.
    """
    masks: dict[str, int] = {}
    for k, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << k
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, score = full, 0, len(pattern)
    best, end = score, 0
    for at, c in enumerate(text, 1):
        same = masks.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(across | up) & full, up & across
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~((same | down) | rise) & full, rise & (same | down)
        if score < best:
            best, end = score, at
    return best, end


def _stands_alone(text: str, begin: int, end: int) -> bool:
    """Whether ``text[begin:end]`` neither begins nor ends within a word."""
    edges = ((at - 1, at) for at in (begin, end) if 0 < at < len(text))
    return not any(_SPACED.match(text[a]) and _SPACED.match(text[b]) for a, b in edges)


class Searcher:
    """Finds some items in normalised texts by one automaton over the pieces of all."""

    def __init__(self, items: list[tuple[int, str]], rate: float):
        import ahocorasick

        self.items, self.budgets = items, [int(rate * len(item)) for _, item in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, ((_, item), errors) in enumerate(zip(items, self.budgets)):
            for at, piece in pieces(item, errors):
                places.setdefault(piece, []).append((k, at))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def matches(self, text: str) -> dict[int, tuple[int, int]]:
        """By index of the items that a text holds: fewest edits, and where that ends."""
        windows: dict[int, list[list[int]]] = {}
        out: dict[int, tuple[int, int]] = {}
        for last, (length, found) in self.automaton.iter(text):
            for k, at in found:
                size, errors = len(self.items[k][1]), self.budgets[k]
                begin = last + 1 - length - at
                if not errors:
                    if k not in out and _stands_alone(text, begin, last + 1):
                        out[k] = (0, last + 1)
                    continue
                own = windows.setdefault(k, [])
                a, b = max(0, begin - errors), begin + size + errors
                if own and a <= own[-1][1]:
                    own[-1] = [min(a, own[-1][0]), max(b, own[-1][1])]
                else:
                    own.append([a, b])
        for k, own in windows.items():
            item = self.items[k][1]
            if item in text:
                out[k] = (0, text.index(item) + len(item))
                continue
            best = min((edits, a + end) for a, b in own for edits, end in [closest(item, text[a:b])])
            if best[0] <= self.budgets[k]:
                out[k] = best
        return out


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, however many there are."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        item = normal(row["text"])
        if item:
            block.append((row["item_id"], item))
            size += len(item)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def contaminated(docs: DataFrame, benchmark: DataFrame, rate: float = ERROR_RATE) -> DataFrame:
    """``doc_id, item_id, edits, end``: each benchmark item that a document holds.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``.  An item counts as
    held if some part of the text differs from it by at most ``rate`` edits a character.
    ``end`` is where the closest part ends in the normalised text.  Null and empty texts
    hold nothing and are held by nothing, and repeated rows on either side give repeated
    matches.  Clean documents have no row.
    """
    schema = "doc_id long, item_id long, edits int, end long"

    def search(items: list[tuple[int, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)  # at most one block

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(shared.value, rate)
            for batch in batches:
                rows = [
                    (doc.as_py(), searcher.items[k][0], edits, end)
                    for doc, text in zip(batch["doc_id"], batch["text"])
                    for k, (edits, end) in searcher.matches(normal(text.as_py())).items()
                ]
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64())
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["doc_id", "item_id", "edits", "end"])

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark):
        found = found.unionByName(search(items))
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, which would spoil an evaluation."""
    return contaminated(tables.load(spark, data_dir, "documents"), tables.load(spark, data_dir, "benchmark"))
