"""Reordering texts so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, which are written with
markers in an order that puts the middle last.  Cuts fall between units, by default code
points: one match of ``(unit)*`` keeps every repetition of its group, so the ends of
that group give both the number of units and the offset of any cut.

Where a text is cut, and whether at all, depends on its id and a seed alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.llm import tables

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
PLAIN_PERCENT = 10  # texts that stay as they are
SUFFIX_FIRST_PERCENT = 20  # of the others, those that begin with the suffix
UNIT = "."

LONG = 1 << 18  # characters from which a text is matched in runs, as captures take some 100 bytes each
FLUSH = 4 << 20

SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


@lru_cache
def _patterns(unit: str) -> tuple[regex.Pattern, regex.Pattern]:
    return regex.compile(f"({unit})*", regex.DOTALL), regex.compile(f"({unit}){{1,{LONG}}}+", regex.DOTALL)


def unit_ends(text: str, unit: str = UNIT) -> list[int]:
    """Where each unit of a text ends; the units must cover it, from left to right."""
    whole, run = _patterns(unit)
    if len(text) <= LONG:
        found = whole.fullmatch(text)
        if found is None:
            raise ValueError(f"units {unit!r} don't cover a text")
        return found.ends(1)
    ends: list[int] = []
    while not ends or ends[-1] < len(text):
        found = run.match(text, ends[-1] if ends else 0)
        if found is None or found.end() == found.start():
            raise ValueError(f"units {unit!r} don't cover a text")
        ends += found.ends(1)
    return ends


def rearranged(doc_id: int | None, text: str, seed: int, unit: str = UNIT) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, characters of prefix and middle, and the text to train on."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    first, second, plain, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    ends = unit_ends(text, unit)
    n = len(ends)
    if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(m in text for m in MARKERS):
        return n, "plain", None, None, text
    a, b = (ends[k - 1] if k else 0 for k in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = UNIT) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``n`` counts the
    units.  ``form`` is ``psm`` or ``spm`` by the order of prefix, suffix and middle, or
    ``plain`` for texts left as they are: a share of all, empty and null ones (as an empty
    text), and those that hold a marker.  Rows that share an id draw the same numbers, and
    so do all null ids.  An empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for doc, text in zip(batch["doc_id"], batch["text"]):
                doc = doc.as_py()
                rows.append((doc, *rearranged(doc, text.as_py() or "", seed, unit)))
                held += len(rows[-1][-1])
                if held >= FLUSH:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def original(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "|".join(MARKERS))
    prefix, suffix = (F.when(form == "psm", parts[a]).otherwise(parts[b]) for a, b in ((1, 2), (2, 1)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearranges all documents for infilling and restores them; both texts as digests."""
    made = fill_in_middle(tables.load(spark, data_dir, "documents"))
    digests = {"output_sha256": F.col("output"), "restored_sha256": original(F.col("output"), F.col("form"))}
    return made.select(*made.columns[:-1], *(F.sha2(text.cast("binary"), 256).alias(name) for name, text in digests.items()))
