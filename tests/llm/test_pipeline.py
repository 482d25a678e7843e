"""Each stage of the corpus pipeline on a few made-up documents, then all stages on an empty table."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, secrets string, badness string, leaked int"
KEY = "AKIA" + "QX7ZP2MN4RT6KW9B"  # made up for this test


def prose(seed, words=60):
    draw = random.Random(seed)
    return " ".join(f"word{draw.randrange(900)}" for _ in range(words))


@pytest.fixture()
def corpus(spark, tmp_path):
    """Documents in a folder with benchmark items and labels; document 5 contains an item."""
    item = prose("item", 30)
    texts = {1: prose(1), 2: prose(1) + " more", 3: prose(3), 4: f"{prose(4)} {KEY} end", 5: f"{prose(5)} {item} {prose(6)}", 6: None, 7: ""}
    texts |= {i: "$$ ## " * 40 + prose(i, 5) for i in range(20, 30)}
    texts |= {i: prose(i) for i in range(100, 200)}
    rows = [(i, text, "en", f"site{i}", len(text or ""), "own column", None, 3) for i, text in texts.items()]
    rows += [rows[2], (None, prose(9), None, None, len(prose(9)), None, None, None)]
    spark.createDataFrame([(0, item), (1, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, 1, 0), (20, 0, None)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return spark.createDataFrame(rows, SCHEMA), str(tmp_path)


def test_stages(spark, corpus):
    docs, folder = corpus
    stages = dict(corpus_pipeline.STAGES)
    run = lambda name: stages[name](spark, docs, folder)
    ids = lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}
    everything = ids(docs)
    assert ids(run("quality classifier")) == everything - set(range(20, 30))
    copies = run("near duplicates")
    assert 2 not in ids(copies) and {1, 3, 4, 5, 6, 7, None} | set(range(100, 200)) <= ids(copies)
    assert ids(run("benchmark leaks")) == everything - {5}
    redacted = run("secrets")
    assert redacted.count() == docs.count()
    changed = redacted.select("doc_id", "text", "n_chars").exceptAll(docs.select("doc_id", "text", "n_chars")).collect()
    assert [(r["doc_id"], KEY in r["text"], r["n_chars"] == len(r["text"])) for r in changed if r["text"]] == [(4, False, True)]
    for name in ("quality classifier", "near duplicates", "benchmark leaks", "secrets"):
        assert run(name).columns == docs.columns
    tokens = {r["doc_id"]: r["token_ids"] for r in run("tokens").collect()}
    assert tokens.keys() == everything and tokens[6] == tokens[7] == [] and len(tokens[1]) > 60


def test_empty_table(spark, corpus):
    docs, folder = corpus
    docs.limit(0).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
