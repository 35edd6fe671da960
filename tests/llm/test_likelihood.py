"""Text likelihood: counts against a plain version, and what the network learns."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugecast.llm import likelihood, recurrent

SCHEMA = "doc_id long, text string, held_out string"  # a column whose name clashes


def texts():
    """Made-up sentences in which each word mostly decides the next, besides odd texts."""
    random.seed(5)
    follows = {w: random.sample([f"w{k}" for k in range(30)], 2) for w in (f"w{k}" for k in range(30))}
    out = [None, "", " \n\t ", "É é W1 w1", "漢字 字", "x" * 200_000, " ".join(["w1"] * 50_000)]
    for _ in range(4000):
        words = ["w0"]
        for _ in range(random.randrange(5, 200)):
            words.append(random.choice(follows[words[-1]]) if random.random() < 0.95 else f"rare{random.randrange(10**6)}")
            if words[-1] not in follows:
                words.append("w0")
        out.append(" ".join(words))
    return out


def test_scores(spark):
    rows = [(k, t, "clash") for k, t in enumerate(texts())] + [(None, "w0 w1", ""), (20, "W0 again", ""), (20, "W0 again", "")]
    held_out = F.col("doc_id") % 5 == 0
    found = likelihood.text_scores(spark.createDataFrame(rows, SCHEMA).repartition(3), held_out).collect()

    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    tokens = [(d, d is None or d % 5 == 0, [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None]) for d, t, _ in rows]
    counts = Counter(w for _, out, words in tokens if not out for w in words)
    total, distinct = sum(counts.values()), len(counts)
    base = lambda words: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
    want = sorted((repr(d), out, len(w), sum(counts[x] > 0 for x in w), total, round(base(w), 4)) for d, out, w in tokens)
    assert sorted((repr(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == want

    unseen = [r for r in found if r.held_out and r.n_tokens > 20]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)  # both are negative
    assert all(r.score < 0 for r in found)


def test_probabilities_sum_to_one_and_state_is_carried():
    counts = np.array([5, 40, 30, 20, 10, 4, 7, 3], float)
    edges = recurrent.class_edges(counts[:6], 3)
    model = recurrent.Model(recurrent.start_parameters(counts, edges), edges)
    stream = np.array(([1, 2, 3, 4, 6, 0] * 3 + [5, 7, 0]) * 3000)
    for _ in range(10):
        model.learn(stream)
    before = np.array([1, 2, 3])
    score = lambda codes: model.log_probabilities(np.array(codes), np.array([len(codes)]))[0]
    each = [score([*before, c]) - score(before) for c in range(8)]
    assert np.exp(each).sum() == pytest.approx(1, abs=1e-4)
    assert np.argmax(each) == 4

    long = [*stream[: 7 * recurrent.WINDOW + 3], *[1] * 1000]
    together = model.log_probabilities(np.array([*long, 0, 1, 2, 0]), np.array([len(long) + 1, 3]))
    assert together == pytest.approx([score([*long, 0]), score([1, 2, 0])], rel=1e-4)


def test_slopes_match_differences():
    counts = np.array([5, 40, 30, 20, 10, 4, 7, 3], float)
    edges = recurrent.class_edges(counts[:6], 3)
    codes = np.array([1, 2, 3, 0, 4, 6, 5, 1, 2, 7, 0])
    random_state = np.random.default_rng(2)
    start = {k: v + 0.3 * random_state.standard_normal(v.shape).astype("f4") for k, v in recurrent.start_parameters(counts, edges).items()}
    model, slopes = recurrent.Model(start, edges), {}
    model._step = lambda found, size: slopes.update(found)
    places = np.arange(len(codes))[:, None]
    loss = lambda m: -m._window(codes, places, np.zeros((m.hidden, 1), "f4"), np.array([0]), False)[0].sum()
    model._window(codes, places, np.zeros((model.hidden, 1), "f4"), np.array([0]), True)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        ends = []
        for sign in (1, -1):
            moved = {k: v.copy() for k, v in start.items()}
            moved[name][at] += sign * 0.01
            ends.append(loss(recurrent.Model(moved, edges)))
        assert (ends[0] - ends[1]) / 0.02 == pytest.approx(slope[at], rel=0.02, abs=0.002), name


def test_no_rows_and_nothing_to_learn_from(spark):
    assert likelihood.text_scores(spark.createDataFrame([], SCHEMA), F.lit(False)).count() == 0
    row = likelihood.text_scores(spark.createDataFrame([(1, "a b", "")], SCHEMA), F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score < 0
