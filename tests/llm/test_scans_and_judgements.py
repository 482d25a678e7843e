"""Token file scans, fingerprints and the quality classifier on small inputs. All texts are made up."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from stitchwork.llm import imatch, token_scan, weak_labels

END = 9


def test_token_scan_finds_every_document_across_blocks(spark, tmp_path):
    rnd = random.Random(3)
    files = {
        "mixed": [rnd.choice([1, 2, 3, END]) for _ in range(200)],
        "long": [1] * 50 + [END, END] + [2] * 30,  # a document over many blocks, an empty and an unfinished one
        "closed": [1, 2, END], "unclosed": [5] * 7, "empty": []}
    want = set()
    for name, tokens in files.items():
        (tmp_path / f"{name}.tokens").write_bytes(np.array(tokens, "<u2").tobytes())
        start, ordinal = 0, 0
        for at, token in enumerate([*tokens, None]):
            if token == END or token is None and at > start:
                want.add((f"{name}.tokens", ordinal, start, at - start, token == END))
                start, ordinal = at + 1, ordinal + 1
    found = token_scan.scan_tokens(spark, str(tmp_path), END, block_tokens=7).collect()
    got = [(r["file"].rpartition("/")[2], *r[1:]) for r in found]
    assert len(got) == len(want) and set(got) == want


def test_fingerprints_follow_edits_and_tell_other_texts_apart(spark, tmp_path):
    rnd = random.Random(4)
    texts = [" ".join(f"term{rnd.randrange(3000)}" for _ in range(120)) for _ in range(60)] + [None, "", "é", "a b"]
    texts += texts[:2]  # repeated rows
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in imatch.fingerprint_corpus(spark, str(tmp_path)).collect()}
    assert sorted(got) == list(range(len(texts)))
    for i, text in rows:
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert got[0]["fingerprint"] == got[64]["fingerprint"] != got[1]["fingerprint"]
    assert np.mean([got[i]["near_edited"] for i in range(59)]) > 0.2
    assert np.mean([got[i]["near_next"] for i in range(59)]) < 0.05


def test_fingerprints_of_long_texts_cover_every_term():
    terms = np.sort(np.random.default_rng(8).integers(1, 1 << 63, 4000, dtype=np.uint64))
    whole = imatch.fingerprint(terms)
    for i in range(0, 4000, 80):
        other = imatch.fingerprint(np.delete(terms, i))
        assert other != whole and 0.9 < imatch.likeness(whole, other) < 1
    assert imatch.likeness(whole, imatch.fingerprint(terms)) == 1


def test_monotonous_texts_are_seen_at_any_length():
    line = [f"word{i}" for i in range(12)]
    rnd = random.Random(7)
    varied = " ".join(f"word{rnd.randrange(3000)}" for _ in range(50_000))
    texts = [" ".join((line * 5000)[:n]) for n in (1999, 2000, 2001, 50_000)] + [varied, None, "one two"]
    fired, _, _ = weak_labels.signs(pa.array(texts), (np.empty(0, np.uint64),) * 2)
    assert fired[:, weak_labels.LABELLERS.index("monotonous")].tolist() == [True] * 4 + [False] * 3


def test_label_model_tells_kinds_apart_and_leaves_clean_documents():
    seen = {(): 900, ("symbols",): 40, ("table", "symbols"): 20, ("abuse 1", "abuse 2", "much abuse"): 60}
    patterns = np.array([[float(name in signs) for name in weak_labels.LABELLERS] for signs in seen])
    for share in (1.0, 0.2):  # a small corpus is judged alike
        bad = weak_labels.learn_labels(patterns, np.array([*seen.values()]) * share)
        assert bad[0] < 0.1 and min(bad[1:]) > 0.9
    only_clean = weak_labels.learn_labels(patterns[:1], np.array([50.0]))
    assert only_clean[0] < 0.1


def test_classifier_rejects_junk_and_abuse_and_keeps_the_rest(spark):
    rnd = random.Random(6)
    plain = lambda n: [f"word{rnd.randrange(400)}" for _ in range(n)]
    rows = []
    for i in range(400):
        words = plain(rnd.choice([30, 80, 200]))
        if i % 10 == 0:
            words = [w + "$$$" for w in words]
        elif i % 10 == 1:
            words[3:3] = ["you", "stupid", "idiot,", "pathetic", "moron"]
        rows.append((i, " ".join(words), "kept as is"))
    rows += [(1000, None, None), (1001, "", ""), (None, "one", None), (5, rows[5][1], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mask string")
    marks = spark.createDataFrame([(i, int(i % 10 == 1)) for i in range(0, 400, 3)] + [(7, None), (None, 1)], "doc_id long, toxic int")
    judged = weak_labels.judge_documents(docs, marks).collect()
    assert sorted(map(str, (r["doc_id"] for r in judged))) == sorted(str(r[0]) for r in rows)
    bad = {r["doc_id"] for r in judged if r["badness"] >= 0.5}
    assert bad == {i for i in range(400) if i % 10 < 2}
    assert weak_labels.judge_documents(docs.limit(0), marks).count() == 0


def test_small_samples_still_teach(spark, monkeypatch):
    draw = lambda share: spark.range(1 << 18).where(weak_labels._drawn("id", share)).count()
    assert draw(1.0) == 1 << 18 and 0 < draw(1e-4) < 80
    # Without anything to learn from, nothing is rejected.
    monkeypatch.setattr(weak_labels, "TRAINED_DOCS", 0)
    docs = spark.createDataFrame([(i, f"$$$ {i}") for i in range(20)], "doc_id long, text string")
    assert weak_labels.judge_documents(docs).where("badness >= 0.5").count() == 0
