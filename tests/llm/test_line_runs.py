"""Shared lines, against a plain count of which documents hold each line."""

from collections import defaultdict

import pytest

from stitchwork.llm import line_runs

LINES = ["A line that several documents hold, word for word", "  a LINE that several documents hold, word for word\t",
         "Another line of more than forty characters, éàü ÉÀÜ", "short line", "", "x" * 39, "y" * 40, "\x0b" + "z" * 39 + " "]
SCHEMA = "doc_id long, text string, holder string"


def plain(rows):
    """What each (doc_id, text) keeps."""
    key = lambda line: line.strip(line_runs.BLANKS).translate(str.maketrans(line_runs.UPPER, line_runs.LOWER))
    rank = lambda doc: -1 << 63 if doc is None else doc
    held = defaultdict(set)
    for doc, text, _ in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(rank(doc))
    goes = lambda doc, k: len(k) >= 40 and len(held[k]) >= 5 and max(held[k]) != rank(doc)
    return sorted((str(doc), "\n".join(x for x in (text or "").split("\n") if not goes(doc, key(x))), tag) for doc, text, tag in rows)


@pytest.fixture()
def rows():
    texts = [[LINES[(i * k + k) % len(LINES)] for k in range(i % 7 + 1)] for i in range(40)]
    rows = [(i, "\n".join(text), "a") for i, text in enumerate(texts)]
    return [*rows, rows[11], (12, LINES[0], "same id, other text"), (None, LINES[0] + "\n" + LINES[6], None), (100, None, "b"), (101, "", "b"),
            (102, "\n".join([LINES[0], "kept", *LINES[:3]] * 300), "long")]


@pytest.mark.parametrize("batches", [1, 4, 12])
def test_lines_stay_in_their_last_document(spark, rows, batches):
    found = line_runs.drop_shared_lines(spark.createDataFrame(rows, SCHEMA), batches=batches).collect()
    assert sorted((str(r.doc_id), r.kept_text, r.holder) for r in found) == plain(rows)
    assert all(r.n_lines - r.n_dropped == r.kept_text.count("\n") + 1 or r.n_lines == r.n_dropped for r in found)
    assert sum(r.n_dropped for r in found) > 50
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("run_")]


def test_no_documents(spark):
    assert line_runs.drop_shared_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_runs_hold_each_key_once(spark):
    runs = line_runs.SortedRuns(spark, 2, fan=2)
    for batch in ([1, 2, 3], [3, 4], [], [1, 4, 5], [5, 6]):
        runs.add(runs.unseen(spark.createDataFrame([(k, len(batch)) for k in batch], "key long, size int")))
    assert len(runs.levels) == 3
    assert sorted(map(tuple, runs.close().collect())) == [(1, 3), (2, 3), (3, 3), (4, 2), (5, 3), (6, 2)]
