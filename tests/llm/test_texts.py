"""Text operators against plain Python versions, on small rows with odd ones among them.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gaugecast.llm import chat, decontamination, fertility, mixing, near_duplicates, repeats, sketch, substrings, tables, token_counts, token_files, warc, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, low string"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(7)
    words = ["".join(r.choices("abcdeé", k=r.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(r.choices(words, k=n)) + "."
    shared, base = prose(90), prose(300)
    parts = base.split(" ")
    texts = [None, "", " \n\t", "one", base, base, " ".join([*parts[:150], "new", *parts[151:]]), shared, prose(60) + "\n" + shared, shared + "\n" + shared, "x" * 3000]
    texts += [prose(r.randint(20, 300)) for _ in range(40)] + [prose(20_000), "日本語。" * 50, "a  b  c <|endoftext|> d"]
    made = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", "clash", "clash") for i, t in enumerate(texts)]
    return made


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {r[0]: r for r in df.collect()}


def test_passages_seen_earlier_go(docs, rows):
    got, seen = by_id(substrings.dedup_substrings(docs, log2_cells=20)), set()
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        assert tuple(got[i]) == (i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))


@pytest.mark.parametrize("step, exact", [(1, False), (1 << 61, True)])
def test_first_places_are_found_for_close_and_distant_ids(spark, capsys, step, exact):
    passage = " ".join(f"w{i}" for i in range(25))
    texts = {None: f"a {passage}", -step: f"b {passage} c", step: f"d {' '.join(f'v{i}' for i in range(30))}", 2 * step: f"{passage} e {passage}"}
    cut = substrings.dedup_substrings(spark.createDataFrame([*texts.items()], "doc_id long, text string"), log2_cells=20)
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == texts | {-step: "b c", 2 * step: "e"}
    cut.explain()
    assert ("decimal" in capsys.readouterr().out) == exact  # decimals cost time, so only ids that need them get them


def test_hashing_a_large_batch_takes_little_memory():
    column = pa.array([random.Random(i).randbytes(2000).hex() for i in range(1000)])
    tracemalloc.start()
    for _, _, block in words.blocks(column):
        at, low, high = repeats._anchors(block, repeats.WIDTH, repeats.REACH)
        words.span_sums(block.data, low, high + repeats.WIDTH)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 48 << 20


def test_merging_a_sketch_holds_one_block_at_a_time():
    once, again = (np.array(x, np.uint16).tobytes() for x in ([3, 7], [7]))
    parts = pa.record_batch([pa.array(np.repeat(np.arange(1000), 2), pa.int32()), *(pa.array([x] * 2000, pa.binary()) for x in (once, again))], names=["block", "seen", "repeated"])
    tracemalloc.start()
    merged = {block: np.frombuffer(cells, np.uint16).tolist() for b in sketch._merge(iter([parts])) for block, cells in zip(*(c.to_pylist() for c in b.columns))}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert merged == dict.fromkeys(range(1000), [3, 7]) and peak < 8 << 20


def test_repeated_strings_go_everywhere(docs, rows):
    got = by_id(repeats.cut_repeats(docs, log2_cells=20))
    data = {i: (t or "").encode() for i, t, *_ in rows}
    count = Counter(x[k : k + 400] for x in data.values() for k in range(len(x) - 399))
    for i, x in data.items():
        gone = np.zeros(len(x), bool)
        for k in range(len(x) - 399):
            if count[x[k : k + 400]] > 1:
                gone[k : k + 400] = True
        assert (got[i]["n_removed"], bytes(got[i]["kept"])) == (gone.sum(), bytes(np.frombuffer(x, np.uint8)[~gone]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_the_librarys(spark, docs, rows, tmp_path, name):
    from tokenizers import Tokenizer

    path = tables.tokenizer_file(name)
    plain = [Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids for _, t, *_ in rows]
    counts = by_id(token_counts.count_tokens(docs, path))
    assert [counts[i]["n_tokens"] for i in range(len(rows))] == [len(x) for x in plain]
    stored = by_id(token_files.read_token_files(token_files.write_token_files(docs, path, str(tmp_path / "ids"))))
    start = 0
    for i, ids in enumerate(plain):
        ids = np.array([*ids, token_files.END], "<u4")
        assert tuple(stored[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 5, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 9000).astype(np.uint32)
    assert (token_files.unpack(token_files.pack(ids, bits), bits)[:9000] == ids).all()


def test_base_rules_and_own_columns(docs, rows):
    judged = fertility.judge(docs, tables.tokenizer_file(fertility.VOCABULARY))
    assert judged.columns[: len(docs.columns)] == docs.columns and "base_failed" in judged.columns
    for i, r in by_id(judged).items():
        words = WORD.findall(rows[i][1] or "")
        assert r["n_words"] == "clash" and r["word_chars"] == sum(map(len, words))
        assert not (r["kept"] and len(words) < 50)


def test_texts_without_close_peers_are_judged(spark):
    r = random.Random(5)
    words = "the of water river some people house small large under after where there which about their would these other could".split()
    prose = lambda n: " ".join(r.choices(words, k=n))
    noisy = lambda n: " ".join(f"|{r.choice('#*$%&<>')}{r.randint(0, 9)}|~" for _ in range(n))  # made-up debris
    made = [(prose(r.randint(130, 250)), "en") for _ in range(60)]
    made += [(prose(600), "en"), (noisy(600), "en"), (prose(200), "xx"), (noisy(200), "xx")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(made)], "doc_id long, text string, lang string")
    got = by_id(fertility.judge(docs, tables.tokenizer_file(fertility.VOCABULARY)))
    assert not any(got[i]["base_failed"] for i in range(60, 64))
    assert not got[61]["kept"] and not got[63]["kept"] and got[62]["kept"]


def test_near_copies_share_a_group(docs):
    got = by_id(near_duplicates.near_duplicates(docs))
    assert [got[i]["group_id"] for i in (4, 5, 6)] == [4, 4, 4] and [got[i]["kept"] for i in (4, 5, 6)] == [True, False, False]
    assert sum(not r["kept"] for r in got.values()) == 2


def groups_by_all_pairs(docs):
    """Groups by id when every text is compared with every other."""
    texts = docs.select(F.col("doc_id").alias("node"), "text")
    pairs = texts.select(F.col("node").alias("a")).join(texts.select(F.col("node").alias("b"))).where("a < b")
    root = {r[0]: r[0] for r in texts.collect()}
    for a, b in near_duplicates.similar(pairs, texts, near_duplicates.rarity(docs)).collect():
        low, high = sorted((root[a], root[b]))
        root = {k: low if v == high else v for k, v in root.items()}
    return root


def edited(r, words, share):
    """Made-up near copy: some words replaced by new ones."""
    return [f"w{r.random()}" if r.random() < share else w for w in words]


def chains(r):
    """Chains of made-up texts, each near the next but not near the one after."""
    return [[f"c{k}x{i}" for i in range(at, at + 300)] for k in range(30) for at in range(0, 125, 25)]


def copies(r):
    base = [f"b{i}" for i in range(300)]
    return [edited(r, base, r.uniform(0.005, 0.03)) for _ in range(150)]


def templates(r):
    """Made-up pages that share most of their text, some with a near copy."""
    frame = [f"t{i}" for i in range(340)]
    pages = [frame + [f"p{k}x{i}" for i in range(60)] for k in range(150)]
    return pages + [edited(r, page, 0.015) for page in pages[::3]]


@pytest.mark.parametrize("texts", [chains, copies, templates])
def test_no_link_between_near_copies_is_lost(spark, texts):
    made = [" ".join(words) for words in texts(random.Random(3))]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(3)
    got = {i: r["group_id"] for i, r in by_id(near_duplicates.near_duplicates(docs)).items()}
    want = groups_by_all_pairs(docs)
    assert 1 < len(set(want.values())) < len(made) and got == want


def test_benchmark_items_with_edits_are_found(spark):
    item = "the quick brown fox jumps over the lazy dog near the old river bank at dawn"
    texts = [item.upper(), "so " + item.replace("lazy", "lzy") + " it goes", item[:40], None, "", "clean text " * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    assert {(r[0], r[1], r[2]) for r in decontamination.contaminated(docs, items).collect()} == {(0, 1, 0), (1, 1, 1)}


def fewest_edits(item, text):
    """The edit distance of an item to any part of a text, by the plain table."""
    row = [0] * (len(text) + 1)
    for k, c in enumerate(item, 1):
        last, row[0] = row[:], k
        for j, d in enumerate(text, 1):
            row[j] = min(last[j - 1] + (c != d), last[j] + 1, row[j - 1] + 1)
    return min(row)


def test_items_of_every_length_are_found(spark):
    r = random.Random(4)
    items = ["2+2=?", "日本の首都は?", "who am i", "a", "是", "", *("".join(r.choices("ab c", k=n)).strip() for n in (19, 20, 30, 45, 70))]
    texts = ["I wonder: who am I?", "so who am ignorant", "答えて、日本の首都は?早く", "12+2=?", "is 2+2=? hard", "abacus", "x a y", None, ""]
    for item in items[-5:]:
        for edits in range(5):
            made = list(item)
            for _ in range(edits):
                made[r.randrange(len(made))] = r.choice(["", "z", "zz"])
            texts.append("zz " + "".join(made) + " zz")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(f[0], f[1]): f[2] for f in decontamination.contaminated(docs, rows).collect()}
    want = {}
    for d, text in enumerate(map(decontamination.normal, texts)):
        for k, item in enumerate(map(decontamination.normal, items)):
            if len(item) >= 20 and (edits := fewest_edits(item, text)) <= int(0.05 * len(item)):
                want[d, k] = edits
            elif item and len(item) < 20:
                left, right = (r"(?<!\w)" if item[0].isascii() and item[0].isalnum() else ""), (r"(?!\w)" if item[-1].isascii() and item[-1].isalnum() else "")
                if re.search(left + re.escape(item) + right, text):
                    want[d, k] = 0
    assert got == want and {k for _, k in want} >= {0, 1, 2, 3, 6, 10}


def test_mix_meets_targets(docs, rows):
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows) and all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in got)
    largest = max(r["size"] for r in got)
    targets, taken = {}, Counter()
    for r in got:
        targets[rows[r["doc_id"]][3]] = r["target"]
        taken[rows[r["doc_id"]][3]] += r["taken"]
    assert all(abs(taken[s] - t) <= largest for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in got))


def test_archives_are_the_same_however_pages_are_dealt(spark, tmp_path):
    big = "<p>" + "same " * 50
    pages = [(3, "http://a/é b", big), (1, "http://a", big), (2, None, None), (7, "http://c\r\nX: y", "small"), (9, "u", "small"), (5, "u", "é" * 5000), (8, "v", big)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    found, digests = [], []
    for n in (1, 4):
        manifest = warc.write_archives(pages.repartition(n), str(tmp_path / str(n)), range_bytes=4000)
        found.append(sorted((r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["html"]) for r in warc.read_archives(manifest).collect()))
        digests.append(sorted((os.path.basename(r["path"]), hashlib.sha256(open(r["path"], "rb").read()).hexdigest()) for r in manifest.collect()))
    assert digests[0] == digests[1] and found[0] == found[1]
    assert [r[:3] for r in found[0] if r[1] == "revisit"] == [(3, "revisit", 1), (8, "revisit", 1)]
    assert found[0][3][3:] == (10000, "é" * 5000)


def test_reply_trees_round_trip(spark):
    lookalike = "a<|end|>\n<\\|turn|> <"
    tree = [(1, 1, None, "user", lookalike, 1.0), (1, 2, 1, "assistant", "b" + lookalike, 3.0), (1, 3, 1, "assistant", None, 0.0), (1, 4, 2, None, "|>", None), (1, 8, 9, "user", "", 0.0), (1, 9, 8, "user", "", 0.0), (2, 5, 77, "user", "orphan", 0.0)]
    messages = spark.createDataFrame(tree, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    made = chat.format_branches(messages)
    got = {(r[0], r[1]): r for r in made.select("tree_id", "leaf_id", "rank", chat.read_turns(F.col("formatted")), chat.read_loss(F.col("formatted"), F.col("loss_spans"))).collect()}
    assert set(got) == {(1, 3), (1, 4), (2, 5)}
    assert [tuple(t) for t in got[1, 4][3]] == [("user", lookalike), ("assistant", "b" + lookalike), ("", "|>")]
    assert got[1, 4][4] == ["b" + lookalike] and got[1, 4]["rank"] == 1 and got[1, 3][4] == [""]


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    path = tables.tokenizer_file("byte_bpe_50k.json")
    made = [
        substrings.dedup_substrings(docs, log2_cells=20),
        repeats.cut_repeats(docs, log2_cells=20),
        token_counts.count_tokens(docs, path),
        token_files.read_token_files(token_files.write_token_files(docs, path, str(tmp_path / "ids"))),
        fertility.judge(docs, tables.tokenizer_file(fertility.VOCABULARY)),
        near_duplicates.near_duplicates(docs),
        mixing.mix_sources(docs),
        decontamination.contaminated(docs, spark.createDataFrame([], "item_id long, text string")),
        chat.conversation_digests(spark.createDataFrame([], tables.SCHEMAS["conversations"])),
        warc.read_archives(warc.write_archives(spark.createDataFrame([], tables.SCHEMAS["pages"]), str(tmp_path / "pages"))),
    ]
    assert [df.count() for df in made] == [0] * len(made)
