"""A quality classifier trained on the combined votes of heuristic labellers.

Simple labellers each look for one sign of a bad document: symbols, tables, shouting, stuttering,
abusive words. They overlap and err. Expectation-maximisation over all documents estimates how often
each fires on good ones and on each kind of bad ones, and so how likely each document is bad given
who fired. Those probabilities are the labels on which a linear scorer over hashed words is trained;
the scorer decides.

The labellers' lists of abusive words are learned, in whatever languages the corpus has, from a sample of
documents that people marked as toxic or not, bounded by ``MARKED_DOCS``. Without marks they are empty.

Probabilities come from counts over the whole corpus. The scorer is trained on a sample bounded by
``TRAINED_DOCS`` and applied to every document.

Defined cases: without anything to learn from, every document is good. A null or empty text shows no sign and scores as such. Repeated rows score alike.
Texts are read whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stitchwork.llm import corpus

TRAINED_DOCS = 8_000
FEATURES = 1 << 18
TEXT_BYTES = 8 << 20
# Words are counted as distinct within so many: over more, any text comes to repeat its words.
WINDOW = 2000
# Labellers are taken to fire on at most this share of good documents.
FALSE_ALARMS = 0.005
# And on at least this share of the kind of bad documents that they are for.
LEAST_HITS = 0.3
MARKED_DOCS = 20_000
# A word counts as abusive if so many marked documents with it are toxic, and this share of them.
LEAST_TOXIC, TOXIC_SHARE = 5, 0.9
# Two labellers share the abusive words between them, so that each can be judged by the other.
LABELLERS = ["symbols", "table", "shouting", "exclaiming", "stuttering", "monotonous", "abuse 1", "abuse 2", "much abuse"]
# Kinds of bad documents, by the labellers that tend to fire on them.
KINDS = [["symbols"], ["table"], ["shouting", "exclaiming"], ["stuttering", "monotonous"], ["abuse 1", "abuse 2", "much abuse"]]

_MARKS = np.zeros(256, bool)
_MARKS[list(b"%$#*&|<>{}~^=+\\@")] = True


def _drawn(key: str, share: float) -> F.Column:
    """Whether a row is in a sample of this share, however small."""
    return F.pmod(F.xxhash64(key, F.lit(1)), F.lit(1 << 53)) < share * (1 << 53)


def abusive_words(docs: DataFrame, marks: DataFrame | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Two lists of word codes. ``marks`` has doc_id and toxic (0 or 1)."""
    if marks is None:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    marks = marks.where("toxic is not null")
    count = marks.count()
    marks = marks.where(_drawn("doc_id", MARKED_DOCS / max(count, MARKED_DOCS)))
    marks = marks.select(F.col("doc_id").alias("marked"), "toxic").limit(2 * MARKED_DOCS)
    taught = docs.join(F.broadcast(marks), F.col("doc_id") == F.col("marked")).select("text", "toxic").dropDuplicates(["text"])

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.text_blocks(batches, limit=TEXT_BYTES):
            codes, offsets = corpus.word_codes(batch.column("text"))
            owner = np.repeat(np.arange(len(batch)), np.diff(offsets))
            order = np.lexsort((owner, codes))
            codes, owner = codes[order], owner[order]
            fresh = np.ones(len(codes), bool)
            fresh[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
            words, at = np.unique(codes[fresh], return_inverse=True)
            toxic = np.bincount(at, batch.column("toxic").to_numpy(zero_copy_only=False)[owner[fresh]], len(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(np.bincount(at, minlength=len(words))), pa.array(toxic.astype(np.int64))],
                ["word", "seen", "toxic"])

    counted = taught.mapInArrow(count_words, "word long, seen long, toxic long").groupBy("word").agg(
        F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
    learned = counted.where((F.col("toxic") >= LEAST_TOXIC) & (F.col("toxic") >= TOXIC_SHARE * F.col("seen")))
    learned = learned.select("word").toArrow().column("word").to_numpy().view(np.uint64)
    odd = (learned & np.uint64(1)).astype(bool)
    return learned[odd], learned[~odd]


def signs(texts: pa.Array, abusive: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which labellers fire on each text, and all word codes with their owners."""
    texts = texts.fill_null("")
    codes, offsets = corpus.word_codes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    words = np.maximum(np.diff(offsets), 1)
    share = lambda hit: np.bincount(owner[hit], minlength=len(texts)) / words
    data = [np.frombuffer(t.as_buffer(), np.uint8) if t.as_py() else np.empty(0, np.uint8) for t in texts]
    bytes_of = lambda table: np.array([table[d].sum() for d in data]) / np.maximum([len(d) for d in data], 1)
    upper, bang = np.zeros(256, bool), np.zeros(256, bool)
    upper[65:91], bang[33] = True, True
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    windows = -(-np.diff(offsets) // WINDOW)
    window = (np.cumsum(windows) - windows)[owner] + (np.arange(len(codes)) - offsets[owner]) // WINDOW
    pairs = np.unique(window * np.int64(1 << 32) + (codes >> np.uint64(33)).astype(np.int64))
    distinct = np.bincount(np.repeat(np.arange(len(texts)), windows)[pairs >> 32], minlength=len(texts)) / words
    first, second = np.isin(codes, abusive[0]), np.isin(codes, abusive[1])
    insults = np.bincount(owner[first | second], minlength=len(texts))
    fired = np.stack([
        bytes_of(_MARKS) > 0.04, share(codes == corpus.word_codes(pa.array(["|"]))[0][0]) > 0.1,
        bytes_of(upper) > 0.25, bytes_of(bang) > 0.02, share(again) > 0.15, (distinct < 0.3) & (words >= 20),
        share(first) > 0, share(second) > 0, insults >= 2], axis=1)
    return fired, codes, owner


def learn_labels(patterns: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Probability of being bad for each distinct pattern of signs, given how many documents show it.

    The labellers' rates on good documents and on each kind of bad ones are estimated together with
    the probabilities. A document without the usual signs of one kind may still be of another.
    """
    kinds = np.array([[name in kind for name in LABELLERS] for kind in KINDS])
    fires = np.vstack([np.full(len(LABELLERS), FALSE_ALARMS / 2), np.where(kinds, 0.5, 0.02)])
    # A kind that no document shows must not come to stand for documents without signs.
    lowest = np.vstack([np.full(len(LABELLERS), 1e-5), np.where(kinds, LEAST_HITS, 1e-5)])
    highest = np.vstack([np.full(len(LABELLERS), FALSE_ALARMS), np.full(kinds.shape, 0.95)])
    share = np.array([0.9, *[0.1 / len(KINDS)] * len(KINDS)])
    for _ in range(steps):
        each = np.log(share)[:, None] + np.log(fires) @ patterns.T + np.log(1 - fires) @ (1 - patterns.T)
        each = np.exp(each - each.max(axis=0))
        each /= each.sum(axis=0)
        mass = each * counts
        share = (mass.sum(axis=1) + 0.1) / (counts.sum() + 0.1 * len(share))
        fires = np.clip((mass @ patterns + 0.01) / (mass.sum(axis=1)[:, None] + 1), lowest, highest)
    return 1 - each[0]


def _features(fired: np.ndarray, codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hashed feature of each text's distinct words and signs. Signs take the first places."""
    words = len(LABELLERS) + (codes % np.uint64(FEATURES - len(LABELLERS))).astype(np.int64)
    text, sign = np.nonzero(fired)
    both = np.unique(np.concatenate([owner * FEATURES + words, text * FEATURES + sign]))
    return both // FEATURES, both % FEATURES


def _train(owner: np.ndarray, features: np.ndarray, labels: np.ndarray, steps: int = 150) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, with steps scaled for each feature."""
    frequent = np.bincount(features, minlength=FEATURES)[features] >= 5
    owner, features = owner[frequent], features[frequent]
    used, at = np.unique(features, return_inverse=True)
    weights, bias, speed = np.zeros(len(used)), 0.0, np.full(len(used), 1e-6)
    for _ in range(steps):
        score = np.bincount(owner, weights[at], len(labels)) + bias
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        slope = np.bincount(at, error[owner], len(used)) + 0.5 * weights
        speed += slope * slope
        weights -= 0.5 * slope / np.sqrt(speed)
        bias -= 2 * error.mean()
    out = np.zeros(FEATURES)
    out[used] = weights
    return out, bias


def judge_documents(docs: DataFrame, marks: DataFrame | None = None, into: str = "badness") -> DataFrame:
    """Add to every row of ``docs`` the probability that its text is bad, replacing a column of
    that name. Documents from one half on are to be rejected. ``marks`` (doc_id, toxic) is optional."""
    docs = docs.drop(into)
    abusive = abusive_words(docs, marks)
    text = docs.select(F.col("text").cast("string").alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.text_blocks(batches, limit=TEXT_BYTES):
            fired, _, _ = signs(batch.column("text"), abusive)
            masks, seen = np.unique(fired @ (1 << np.arange(len(LABELLERS))), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(masks), pa.array(seen)], ["mask", "seen"])

    # At most one row for each combination of signs.
    votes = text.mapInArrow(vote, "mask long, seen long").groupBy("mask").agg(F.sum("seen").alias("seen")).toPandas()
    masks, counts = votes["mask"].to_numpy(np.int64), votes["seen"].to_numpy(np.float64)
    unpack = lambda m: (m[:, None] >> np.arange(len(LABELLERS)) & 1).astype(float)
    bad = dict(zip(masks.tolist(), learn_labels(unpack(masks), counts).tolist())) if len(masks) else {}

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.text_blocks(batches, limit=TEXT_BYTES):
            fired, codes, owner = signs(batch.column("text"), abusive)
            owner, features = _features(fired, codes, owner)
            begins = np.searchsorted(owner, np.arange(len(batch) + 1))
            parts = [features[a:b].astype(np.int32).tobytes() for a, b in zip(begins[:-1], begins[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(fired @ (1 << np.arange(len(LABELLERS)))), pa.array(parts, pa.binary())], ["mask", "features"])

    draw = _drawn("text", TRAINED_DOCS / max(counts.sum(), TRAINED_DOCS))
    # Equal texts teach nothing new, and could otherwise fill the sample.
    taught = text.where(draw).dropDuplicates(["text"]).mapInArrow(sample, "mask long, features binary").limit(2 * TRAINED_DOCS).toArrow()
    lists = [np.frombuffer(x.as_buffer(), np.int32) for x in taught.column("features")]
    labels = np.array([bad[m] for m in taught.column("mask").to_pylist()])
    owners = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    weights, bias = _train(owners, np.concatenate([*lists, np.empty(0, np.int32)]).astype(np.int64), labels) if len(lists) else (np.zeros(FEATURES), -30.0)
    weights = weights.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.text_blocks(batches, limit=TEXT_BYTES):
            owner, features = _features(*signs(batch.column("text"), abusive))
            total = np.bincount(owner, weights[features], minlength=len(batch)) + bias
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], [*batch.schema.names, into])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(into, T.DoubleType())]))


def judge_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being bad, and whether it is kept."""
    marks = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    judged = judge_documents(corpus.read_documents(spark, folder).select("doc_id", "text"), marks)
    return judged.select("doc_id", "badness", (F.col("badness") < 0.5).alias("kept"))
