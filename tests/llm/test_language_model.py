"""Scores of the language model against a plain Python version on small made-up texts."""

import math
import random
from collections import Counter

import pytest

from stitchwork.llm import interpolation
from tests.llm.test_corpus_operators import words

END = None


def steps(text):
    """Each word with the word and the pair of words before it; a text begins after an end."""
    own = [*words(text), END]
    for i, word in enumerate(own):
        last = own[i - 1] if i else END
        yield word, last, ((own[i - 2] if i > 1 else END), last) if i else "begin"


def counts(texts):
    one, two, three = Counter(), Counter(), Counter()
    for text in texts:
        for word, last, pair in steps(text):
            one[word] += 1
            two[last, word] += 1
            three[pair, word] += 1
    return one, two, three


def estimates(seen, step, known):
    (one, two, three), (word, last, pair) = seen, step
    pairs = one[END] if pair == "begin" else two[pair]
    used, depth = (pairs, 1) if pairs else (one[last], 0)
    total = sum(one.values())
    return (depth, used.bit_length()), [
        three[pair, word] / max(pairs, 1), two[last, word] / max(one[last], 1), one[word] / max(total, 1), 1 / (known + 1)]


def plain_scores(texts, held, tuned):
    learned = counts(t for i, t in texts.items() if i not in held)
    known = len(learned[0])
    rest = counts(t for i, t in texts.items() if i not in held and i not in tuned)
    cases = [estimates(rest, step, known) for i, t in texts.items() if i in tuned - held for step in steps(t)]
    weights = {}
    for _ in range(interpolation.ITERATIONS):
        sums = {}
        for bucket, p in cases:
            share = [w * x for w, x in zip(weights.get(bucket, [0.3, 0.3, 0.3, 0.1]), p)]
            sums[bucket] = [s + x / sum(share) for s, x in zip(sums.get(bucket, [1e-3] * 4), share)]
        moved = {b: [x / sum(s) for x in s] for b, s in sums.items()}
        done = weights and max(abs(x - y) for b in moved for x, y in zip(moved[b], weights[b])) < 1e-3
        weights = moved
        if done:
            break
    buckets = 2 * interpolation.DEPTH
    everywhere = [sum(s[k] for s in sums.values()) + 1e-3 * (buckets - len(sums)) for k in range(4)]
    out = {}
    for i, text in texts.items():
        score = 0
        for step in steps(text):
            bucket, p = estimates(learned, step, known)
            w = list(weights.get(bucket, [x / sum(everywhere) for x in everywhere]))
            w[0] *= bucket[0]
            w[1] *= bucket != (0, 0)
            score += math.log10(sum(x * y for x, y in zip(w, p)) / sum(w))
        total = sum(learned[0].values())
        out[i] = sum(math.log10((learned[0][word] + 1) / (total + known + 1)) for word, _, _ in steps(text)), score
    return out


def test_both_scores_match_plain_python(spark):
    rnd = random.Random(11)
    texts = {i: " ".join(f"w{min(rnd.randrange(12), rnd.randrange(12))}" for _ in range(rnd.randrange(30))) for i in range(120)}
    texts |= {120: None, 121: "", 122: "unseen words w1 w2", 123: "W1 w2\tw1"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = plain_scores(texts, {i for i in texts if i % 3 == 0}, {i for i in texts if i % 5 == 1})
    got = interpolation.score_documents(docs, docs["doc_id"] % 3 == 0, docs["doc_id"] % 5 == 1).collect()
    assert {r.doc_id: r.base_score for r in got} == pytest.approx({i: w[0] for i, w in want.items()})
    assert {r.doc_id: r.score for r in got} == pytest.approx({i: w[1] for i, w in want.items()}, rel=2e-3)


def test_without_training_texts_every_word_is_certain(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    got = interpolation.score_documents(docs, docs["doc_id"] > 0, docs["doc_id"] < 0).collect()
    assert [r.score for r in got] == [0, 0]
    assert not interpolation.score_documents(docs.limit(0), docs["doc_id"] > 0, docs["doc_id"] < 0).count()
