"""The corpus operators against plain Python on small texts. All texts and credentials are made up."""

import os
import random
import re

import numpy as np
import pytest
import tiktoken

from stitchwork.llm import bpe, contamination, interpolation, packing, passages, secrets, set_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRET = "0123456789abcdef" * 3


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def runs(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    rows = [None, "", "  ", "one two", "One  two", "é😀 Token=\"" + SECRET + "\" tail", "token: api_key: abcdefghijk"]
    for _ in range(40):
        base = [f"w{rnd.randrange(300)}" for _ in range(rnd.choice([5, 8, 20, 60, 200]))]
        for _ in range(rnd.randint(1, 4)):
            copy = list(base)
            for _ in range(rnd.randint(0, 1 + len(copy) // 30)):
                copy[rnd.randrange(len(copy))] = f"w{rnd.randrange(300)}"
            rows.append(" ".join(copy))
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts") / "docs")
    rows = [(i, t, f"s{i % 7}", "x") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string, component string").write.parquet(path)
    return spark.read.parquet(path)


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {i: runs(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for i in texts:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r[0]: (r[1], r[2]) for r in set_join.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in texts}


def test_similar_texts_are_filed_together_once(spark):
    text = [f"w{i}" for i in range(200)]
    rows = [(1, " ".join(text)), (2, " ".join(text[1:])), (3, " ".join(text[::-1]))]
    got = set_join.shared_files(spark.createDataFrame(rows, "doc_id long, text string"), 1).collect()
    assert len(got) == len({r.key for r in got}) == 2 and all(r.times > 10 for r in got)


def test_a_copy_without_id_leaves_its_group_together(spark):
    text = "one line that three rows of this made up table hold"
    rows = [(None, text), (7, text), (3, text), (None, "alone")]
    got = set_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, ((r.doc_id, r.component_id) for r in got))) == ["(3, 3)", "(7, 3)", "(None, 3)", "(None, None)"]


def test_encoding_equals_tiktoken_and_decodes(docs, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS), "rb") as file:
        ranks = file.read()
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    coded = bpe.encode_documents(docs, ranks)
    for doc_id, ids, text in coded.select("doc_id", "token_ids", bpe.decoder(ranks)("token_ids")).collect():
        assert ids == plain.encode_ordinary(texts[doc_id] or "")
        assert bytes(text) == (texts[doc_id] or "").encode()


def test_secret_spans(docs):
    found = {r[0]: [(x["kind"], x["start"], x["end"]) for x in r[1]] for r in secrets.find_secrets(docs, ["doc_id"]).collect()}
    assert found[5] == [(0, 3, 58), (2, 10, 58)]
    assert not any(spans for doc_id, spans in found.items() if doc_id != 5)


def test_shards_keep_copies_together(docs, texts):
    got = packing.pack_documents(docs, 4).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({(texts[r.doc_id], r.shard) for r in got}) == len(set(texts.values()))


def test_contained_items(spark, docs, texts):
    part = " ".join(words(texts[max(texts, key=lambda i: len(texts[i] or ""))])[20:40])
    items = spark.createDataFrame([(1, part), (2, None), (3, "not in any of the texts here")], "item_id long, text string")
    got = {(r.doc_id, x.item_id) for r in contamination.find_items(docs, items).collect() for x in r.leaked}
    want = {(i, 1) for i, t in texts.items() if len(runs(part) & runs(t)) >= 0.75 * len(runs(part))}
    assert got == want and want


def test_scores_count_training_words(docs, texts):
    held = docs["doc_id"] % 3 == 0
    seen = [w for i, t in texts.items() if i % 3 for w in [*words(t), None]]
    for r in interpolation.score_documents(docs, held, docs["doc_id"] % 5 == 1).collect():
        own = [*words(texts[r.doc_id]), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in set(seen) for w in own), len(seen))
        assert r.score <= 0


def test_very_short_items_are_always_found(spark):
    rnd = random.Random(15)
    lines = [[f"u{rnd.randrange(10**6)}" for _ in range(60)] for _ in range(300)]
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], f"{name} long, text string")
    items = table([line[20:25 + i % 3] for i, line in enumerate(lines)], "item_id")
    got = contamination.find_items(table(lines, "doc_id"), items).collect()
    assert all([x.item_id for x in r.leaked] == [r.doc_id] for r in got)


def test_two_words_before_decide_what_follows(spark):
    # Made up texts in which "b" alone leaves open what comes next, and "a b" or "x b" does not.
    rows = [(i, "a b c" if i % 2 else "x b d") for i in range(400)] + [(1000, "a b c"), (1001, "a b d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in interpolation.score_documents(docs, docs["doc_id"] >= 1000, docs["doc_id"] % 8 < 2).collect()}
    assert got[1000] > -0.5 and got[1000] - got[1001] > 1


def test_passage_inside_lines_is_found(spark):
    rnd = random.Random(9)
    some = lambda n: " ".join(f"v{rnd.randrange(10**6)}" for _ in range(n))
    shared = some(60)
    rows = [(1, f"{some(33)} {shared} {some(20)}"), (2, f"{some(7)} {shared}"), (3, some(90)), (4, None)]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.removed) for r in got} == {(1, False), (2, True)}


def test_few_paragraphs_hit_the_bitmaps_by_chance():
    rng = np.random.default_rng(8)
    held, other = (rng.integers(0, 1 << 64, (4, n), dtype=np.uint64) for n in (400_000, 100_000))
    bitmaps, bits = np.zeros((2, 1 << 23), np.uint8), passages.places(held, 26).ravel()
    np.bitwise_or.at(bitmaps[1], bits // 8, (1 << (bits % 8)).astype(np.uint8))
    assert passages.hits(bitmaps, held)[1].all() and passages.hits(bitmaps, other)[1].mean() < 0.02


def test_all_paragraphs_of_a_band_are_compared(spark):
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(1, 1 << 63, 12, dtype=np.uint64)) for _ in range(7)]
    sets[4] = np.unique(np.append(sets[2][1:], np.uint64(5)))  # neither has the lowest or the highest key
    rows = [(key, [1], bytearray(runs.tobytes())) for key, runs in enumerate(sets)]
    table = spark.createDataFrame(rows, "key long, bands array<long>, runs binary")
    assert sorted(map(tuple, passages.link_paragraphs(table, 8).collect())) == [(2, 2), (4, 2)]


def test_near_copies_are_joined_by_few_links(spark):
    rng = np.random.default_rng(4)
    draw = lambda n: rng.integers(1, 1 << 63, n, dtype=np.uint64)
    common, apart = draw(12), draw(9)
    # 200 near copies of one set, 50 sets that share half of theirs, which is too little
    sets = [np.unique(np.append(common, draw(1))) for _ in range(200)] + [np.unique(np.append(apart, draw(9))) for _ in range(50)]
    rows = [(key, [1, 2], bytearray(runs.tobytes())) for key, runs in enumerate(sets)]
    table = spark.createDataFrame(rows, "key long, bands array<long>, runs binary")
    files = table.selectExpr("key", "explode(bands) AS file")
    links = set_join.link_small(files, table, 8, 75).collect()
    assert 199 <= len(links) <= 2 * 199 and all(r.a < 200 and r.b < 200 for r in links)
    assert {tuple(r) for r in passages.link_paragraphs(table, 8).collect()} == {(key, 0) for key in range(200)}
