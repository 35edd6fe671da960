"""Texts rearranged for infilling, against a plain version and an exact round trip."""

import hashlib

import pytest
from pyspark.sql import functions as F

from gaugecast.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, form string"

# Made up for the test: markers in a text, line breaks, characters of one to four bytes.
TEXTS = [None, "", "x", "ab", "a <P> b", "<M>", "line\nline\r\n\n", "naïve 漢字 🙂 é", "word " * 400, "é🙂" * 200_000]


def plain_version(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, "<S>" + text[b:] + "<P>" + text[:a] + "<M>" + text[a:b]
    return n, "psm", a, b - a, "<P>" + text[:a] + "<S>" + text[b:] + "<M>" + text[a:b]


def test_rearranged_as_defined_and_restored(spark):
    rows = [(k, text, "clash") for k, text in enumerate(TEXTS * 12)] + [(3, "twice", ""), (3, "twice", ""), (None, "no id", "")]
    made = fim.fill_in_middle(spark.createDataFrame(rows, SCHEMA))
    found = made.withColumn("restored", fim.original(F.col("output"), F.col("form"))).collect()
    key = lambda r: tuple(map(repr, r))
    assert sorted((tuple(r)[:-1] for r in found), key=key) == sorted(((d, *plain_version(d, t)) for d, t, _ in rows), key=key)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert sorted((repr(r.doc_id), r.restored) for r in found) == sorted((repr(d), t or "") for d, t, _ in rows)


def test_cuts_between_words():
    text = "one two  three\nfour "
    ends = fim.unit_ends(text, r"\S+\s*")
    assert [text[a:b] for a, b in zip([0, *ends], ends)] == ["one ", "two  ", "three\n", "four "]
    assert fim.unit_ends(text * 30_000, r"\S+\s*")[-1] == len(text) * 30_000
    with pytest.raises(ValueError):
        fim.unit_ends(" leading", r"\S+\s*")


def test_no_rows(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
