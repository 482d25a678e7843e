"""Aligned tokens, against encoding whole texts and walking along both token lists."""

import os
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stitchwork.llm import token_alignment

TEXTS = ["The cutter's 12 pieces , done : \"all\" of them.", "Раскрой ткани готов, 240 м 5 кг", "a  b\tc \n\n d", " leading and trailing ", "", None, " ",
         "<|endoftext|> and <s> are plain text", "日本語のテキスト and more", "no▁piece", "näive \x00 \x1f e\x85 f", "\U0001f9f5 thread",
         "long " * 5000 + "text", "The cutter's 12 pieces , done : \"all\" of them."]


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, name), "rb").read() for name in (token_alignment.BYTE_LEVEL, token_alignment.PIECES)]


def walk(text, a, b):
    """Groups of the whole text's tokens, each as two lists of ids."""
    ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
    size_a = [len(a.id_to_token(i)) for i in ids[0]]
    size_b = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace(token_alignment.SPACE, " ").encode()) for i in ids[1]]
    if sum(size_a) != sum(size_b):
        return []
    groups, left, right, i, j = [], [], [], 0, 0
    ahead = 0  # bytes by which the first list is ahead
    while i < len(size_a) or j < len(size_b):
        if ahead <= 0 and i < len(size_a):
            left.append(ids[0][i])
            ahead, i = ahead + size_a[i], i + 1
        else:
            right.append(ids[1][j])
            ahead, j = ahead - size_b[j], j + 1
        if ahead == 0 and left and right:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_same_as_whole_texts(spark, models):
    a, b = Tokenizer.from_str(models[0].decode()), SentencePieceProcessor(model_proto=models[1])
    a.encode_special_tokens = True
    want = [walk(text, a, b) for text in TEXTS]
    counts = Counter((x[-1], y[-1]) for groups in want for x, y in groups)
    highest = defaultdict(int)
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    docs = spark.createDataFrame([(i, text, "x", 0) for i, text in enumerate(TEXTS)], "doc_id long, text string, pair string, block int")
    found = token_alignment.count_links(token_alignment.align_documents(docs.repartition(3), *models)).orderBy("doc_id").collect()
    assert len(found) == len(TEXTS)
    for row, groups in zip(found, want):
        assert row.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert (row.n_a, row.n_b) == (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups))
        links = [(x[-1], y[-1]) for x, y in groups]
        assert row.n_groups == row.n_links == len(links)
        assert row.count_sum == sum(map(counts.__getitem__, links))
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
        assert row.pair == "x"


def test_forgotten_parts_change_nothing(models, monkeypatch):
    aligner = token_alignment.Aligner(*models)
    sizes, groups, links = aligner.align(TEXTS)
    monkeypatch.setattr(token_alignment, "KEPT_PARTS", 3)
    monkeypatch.setattr(token_alignment, "BUNCH", 2)
    again = [aligner.align([text]) for text in TEXTS]
    assert [x[1][0] for x in again] == groups
    assert [x[0][0].tolist() for x in again] == sizes.tolist()
    assert [link for x in again for link in x[2].tolist()] == links.tolist()


def test_no_documents(spark, models):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.count_links(token_alignment.align_documents(docs, *models)).collect() == []


def test_a_block_is_aligned_in_small_pieces():
    texts = ["word " * 20_000] * 45 + ["long " * 400_000, None]  # 100 kB each, then one of 2 MB
    pieces = list(token_alignment.block_pieces([pa.RecordBatch.from_pydict({"text": texts})], first=7))
    assert [text for _, piece in pieces for text in piece.column("text").to_pylist()] == texts
    assert {block for block, _ in pieces} == {7, 8}
    sizes = [[len(text or "") for text in piece.column("text").to_pylist()] for _, piece in pieces]
    assert all(sum(x) <= token_alignment.PIECE_BYTES or len(x) == 1 or x[1:] == [0] for x in sizes)
