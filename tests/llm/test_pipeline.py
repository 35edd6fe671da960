"""The corpus pipeline from raw rows to token files, on small rows made up for the test."""

import random

import corpus_pipeline

from gaugecast.llm import tables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def stored(spark, folder, docs, items):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, tables.SCHEMAS["benchmark"]).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_from_documents_to_token_files(spark, tmp_path):
    r = random.Random(1)
    words = ["".join(r.choices("etaoinshrdlu", k=r.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(r.choices(words, k=n)) + "."
    item = prose(15)
    texts = [prose(r.randint(100, 200)) for _ in range(60)]
    near = texts[7].replace(" ", "  ", 3).rsplit(" ", 2)[0]
    odd = {100: None, 101: "", 102: prose(9), 103: "buy now " * 90, 104: near, 105: texts[8], 106: prose(60) + " " + item + " " + prose(60)}
    docs = [(i, t, "en", f"s{i % 2}", 0, "clash") for i, t in [*enumerate(texts), *odd.items()]]
    docs += [(None, text, None, None, None, None) for text in (prose(150), texts[9] + " more", prose(80) + " " + item)]
    data = stored(spark, tmp_path / "some", docs, [(1, item), (2, None)])

    kept, left = tables.load(spark, data, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, data)
        assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        left.append({(row["doc_id"], row["text"]) for row in kept.collect()})
    good, distinct, clean = left
    ids = {i for i, _ in good}  # the rules may find a text or two unlike the others
    assert ids >= {7, 8, 9, 104, 105, 106, None} and len(ids & {*range(60)}) > 55 and not {i for i, _ in good} & {100, 101, 102, 103}
    assert {i for i, _ in good - distinct} - {None} == {104, 105} and len(good - distinct) == 3
    assert {i for i, _ in distinct - clean} == {106, None} and len(distinct - clean) == 2

    out = corpus_pipeline.run(spark, data).collect()
    assert {row["doc_id"] for row in out} <= {i for i, _ in clean}
    ends = sorted((row["start"], row["start"] + row["n_tokens"]) for row in out)
    assert ends[0][0] == 0 and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, stored(spark, tmp_path / "none", [], [])).count() == 0
