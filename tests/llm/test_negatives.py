"""Hard negatives and the score search behind them, against scoring every pair."""

import math
import random

import pytest

from stitchwork.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, anchor_id string, bucket int"


def plain(rows):
    """All (anchor, positive, rank, negative, scores) by scoring every pair."""
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    dot = lambda a, b: sum(x * y for x, y in zip(rows[a][1], rows[b][1]))
    out = []
    for a in rows:
        if a % 10:
            continue
        ranked = sorted((-dot(a, b), b) for b in rows if b != a)
        for s, p in [x for x in ranked if rows[x[1]][0] == rows[a][0]][:negatives.POSITIVES]:
            fits = [x for x in ranked if rows[x[1]][0] != rows[a][0] and 50 * -s <= 100 * -x[0] <= 95 * -s]
            out += [(a, p, k, n, -s, -t) for k, (t, n) in enumerate(fits[:negatives.NEGATIVES], 1)]
    return sorted(out)


def made_up_vectors(count, width, lengths):
    """Made-up vectors around a few centres, so that close ones of all labels exist."""
    draw = random.Random(5)
    centres = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(count):
        near = draw.choice([0.05, 0.6, 3])
        v = [c + draw.gauss(0, near) for c in draw.choice(centres)]
        size = draw.choice(lengths) / math.hypot(*v)
        rows.append((i, draw.randrange(3), [round(x * size * 64) / 64 for x in v]))
    return rows


@pytest.mark.parametrize("lengths", [[1.0], [0.1, 1.0, 30.0]])
@pytest.mark.parametrize("size", [40, 10_000])
def test_same_as_scoring_every_pair(spark, monkeypatch, lengths, size):
    monkeypatch.setattr(negatives, "BUCKET_ROWS", size)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", max(size // 5, 1))
    rows = made_up_vectors(240, 6, lengths) + [(500, 1, [0.0] * 6), (510, 1, [0.5])]
    unusable = [(None, 1, [1.0] * 6), (520, None, [1.0] * 6), (530, 1, None), (540, 1, [1.0, None]), (550, 1, [float("nan")] * 6),
                (560, 1, [float("inf")] * 6)]
    table = spark.createDataFrame([(*r, "extra", 7) for r in [*rows, *rows[:30], *unusable]], SCHEMA)
    mined = negatives.mine_negatives(negatives.whole_vectors(table), negatives.F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, mined.collect())) == plain(rows)


def test_no_vectors(spark):
    vectors = negatives.whole_vectors(spark.createDataFrame([], SCHEMA))
    assert negatives.mine_negatives(vectors, negatives.F.lit(True)).collect() == []
