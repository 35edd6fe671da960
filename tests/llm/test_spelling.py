"""Spelling variants against a plain comparison of all words with each other."""

import random
from collections import Counter

from gaugecast.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_version(texts):
    letters = lambda c: "a" <= c.lower() <= "z" and c.isascii() or "À" <= c <= "ÿ"
    counts = Counter()
    for text in texts:
        marked = "".join((c.lower() if c.isascii() else c) if letters(c) else " " for c in text or "")
        counts.update(w for w in marked.split(" ") if len(w) >= 6)
    words = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    forms = {w: f for w, f in best.items() if words[f] >= 5 * words[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    return {(w, forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()}


def test_variants_as_in_plain_version(spark, monkeypatch):
    # Words made up for the test: chains of ever rarer variants, ties, accents, and a long run of letters.
    random.seed(3)
    texts = [None, "", "12 . ,", "q" * 70_000 + " " + "éÿ×" * 3]
    for base in ("weather", "whether", "république", "Étoileß", "aaaaaa", "banana"):
        for n in (150, 26, 5):
            texts += [base] * n
            k = random.randrange(len(base))
            base = base[:k] + random.choice("xyzè") + base[k + random.randrange(2) :]
    texts += ["".join(random.choice("ab") for _ in range(random.randrange(5, 10))) for _ in range(3000)]
    random.shuffle(texts)
    texts = [" ,\n"[k % 3].join(t or "" for t in texts[k : k + 7]) for k in range(0, len(texts), 7)]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    want = plain_version(texts)
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == want
    assert any(root not in (word, form) for word, form, root, *_ in want)

    monkeypatch.setattr(spelling, "SLICE_WORDS", 7)  # large blocks in slices
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 5)
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == want


def test_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
