"""A three-word language model by deleted interpolation, and the score it gives every document.

The probability of a word after two others mixes four estimates: the relative frequency of the three
words after the first two, that of the last two after the middle one, that of the word alone, and an
even share for every word known or unknown. The weights of the mixture depend on how often the two
words before were seen together, or if never, how often the last of them was, in buckets by powers of
two. At the beginning of a text only its boundary comes before. The weights are learned by expectation-maximisation on documents held out of the training
part, with estimates from which those documents' own counts are deleted; the final estimates use the
whole training part.

Corpus-wide counts never meet in one place. Texts are encoded once into blocks; each block sends its
distinct words, pairs and triples with counts to shards, which add them up and answer with the totals.
Codes travel in order, as the steps between them, and those of pairs and triples have 56 bits.

Defined cases: a null or empty text holds the end symbol alone. Repeated rows are scored, and
counted, each time. With no training document every word has probability 1. Other columns of the
input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchwork.llm import corpus

END = np.uint64(0x5EED0FE2D0C5)
BEGIN = np.uint64(0xBE61F2A7C3D9)
SHORT = ~np.uint64(0xFF)
SCORED, TRAINED, TUNED = 0, 1, 2
DEPTH = 40
BUCKETS = 2 * DEPTH  # for contexts of one word, then of two
ESTIMATES = 4
PARTS = ("words", "pairs", "triples")
ITERATIONS = 12
TEXT_BYTES = 12 << 20

BLOCK = "block long, role int, doc_id array<long>, offsets binary, vocabulary binary, tokens binary"
REQUEST = "shard int, block long, role int, " + ", ".join(f"{p} binary, {p}_counts binary" for p in PARTS)
ANSWER = ("block long, shard int, " + ", ".join(f"{p} binary, {p}_held binary" for p in PARTS)
          + ", known long, total long, held long")
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def _shard_order(codes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The ascending order of codes, and where each shard begins in it."""
    order = np.argsort(codes)
    return order, corpus.by_shard(codes[order], shards)[1]


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of one role each: a vocabulary of word codes and every text as positions in it."""
    names = ["block", "role", "doc_id", "offsets", "vocabulary", "tokens"]
    serial = TaskContext.get().partitionId() << 24
    for batch in corpus.text_blocks(batches, limit=TEXT_BYTES):
        roles = batch.column("role").to_numpy(zero_copy_only=False)
        for role in np.unique(roles):
            part = batch.filter(pa.array(roles == role))
            codes, offsets = corpus.word_codes(part.column("text"))
            codes = np.insert(codes, offsets[1:], END)
            offsets = offsets + np.arange(len(offsets))
            vocabulary, tokens = np.unique(codes, return_inverse=True)
            ids = part.column("doc_id")
            ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array([serial]), pa.array([role], pa.int32()), ids]
                + [pa.array([x], pa.binary()) for x in (corpus.pack(offsets), corpus.pack_codes(vocabulary), corpus.pack(tokens.astype(np.int32)))],
                names)
            serial += 1


def _ngrams(block: pa.RecordBatch | pa.Table, row: int) -> dict:
    """A block's words, its distinct pairs and triples, and for each token the position of its pair
    and triple. ``first`` tells the tokens that begin a text."""
    vocabulary = corpus.unpack_codes(block.column("vocabulary")[row])
    tokens = corpus.unpack(block.column("tokens")[row], np.int32).astype(np.int64)
    before = np.concatenate([[np.searchsorted(vocabulary, END)], tokens[:-1]])
    pairs, at = np.unique(before * len(vocabulary) + tokens, return_inverse=True)
    left, right = vocabulary[pairs // len(vocabulary)], vocabulary[pairs % len(vocabulary)]
    pair_codes = corpus.mix(left * np.uint64(3) ^ corpus.mix(right + END)) & SHORT
    first = vocabulary[before] == END
    # The pair before a token, or the beginning of the text.
    context = np.where(first, len(pairs), np.concatenate([[0], at[:-1]]))
    triples, triple_at = np.unique(context * len(vocabulary) + tokens, return_inverse=True)
    left, right = np.append(pair_codes, BEGIN)[triples // len(vocabulary)], vocabulary[triples % len(vocabulary)]
    return {"words": vocabulary, "words_at": tokens, "before": before, "first": first, "pairs": pair_codes, "pairs_at": at,
            "triples": corpus.mix(left * np.uint64(5) ^ corpus.mix(right + BEGIN)) & SHORT, "triples_at": triple_at}


def _contexts(x: dict, words: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token, how often the word before it and the two words before it were seen."""
    one = words[x["before"]]
    return one, np.where(x["first"], one, np.concatenate([[0], pairs[x["pairs_at"][:-1]]]))


def _requests(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                x, role = _ngrams(batch, row), batch.column("role")[row].as_py()
                parts = []
                for name in PARTS:
                    codes = x[name]
                    counts = np.bincount(x[name + "_at"], minlength=len(codes)).astype(np.uint32) * np.uint32(role != SCORED)
                    order, begins = _shard_order(codes, shards)
                    parts += [(corpus.pack_codes, codes[order], begins), (corpus.pack, counts[order], begins)]
                columns = [pa.array([pack(v[b[s]:b[s + 1]]) for s in range(shards)], pa.binary()) for pack, v, b in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(shards, dtype=np.int32)), pa.array(np.full(shards, batch.column("block")[row].as_py())),
                     pa.array(np.full(shards, role, np.int32)), *columns],
                    ["shard", "block", "role", *(column for p in PARTS for column in (p, p + "_counts"))])
    return run


def _add_up(group: pa.Table) -> pa.Table:
    """Totals of one shard's words, pairs and triples, answered to each block in the order it asked."""
    roles = group.column("role").to_numpy()
    out, figures = {}, []
    for name in PARTS:
        codes = [corpus.unpack_codes(cell) for cell in group.column(name)]
        ends = np.cumsum([len(c) for c in codes])[:-1]
        distinct, at = np.unique(np.concatenate(codes), return_inverse=True)
        seen = np.concatenate([corpus.unpack(cell, np.uint32) for cell in group.column(name + "_counts")]).astype(np.int64)
        tuned = np.repeat(roles == TUNED, [len(c) for c in codes])
        total = np.zeros(len(distinct), np.int64)
        held = np.zeros(len(distinct), np.int64)
        np.add.at(total, at, seen)
        np.add.at(held, at[tuned], seen[tuned])
        out[name] = [corpus.pack(x) for x in np.split(total[at], ends)]
        out[name + "_held"] = [corpus.pack(x) if r == TUNED else None for r, x in zip(roles, np.split(held[at], ends))]
        figures += [int((total > 0).sum()), int(total.sum()), int(held.sum())] if name == "words" else []
    once = lambda v: pa.array([v] + [0] * (len(group) - 1), pa.int64())
    return pa.table({"block": group.column("block"), "shard": group.column("shard"),
                     **{k: pa.array(v, pa.binary()) for k, v in out.items()},
                     "known": once(figures[0]), "total": once(figures[1]), "held": once(figures[2])})


def _answered(x: dict, answers: pa.Table, shards: int, suffix: str = "") -> list[np.ndarray]:
    """The totals of a block's words, pairs and triples, in the block's own order."""
    rows = np.argsort(answers.column("shard").to_numpy())
    found = []
    for name in PARTS:
        order, _ = _shard_order(x[name], shards)
        counts = np.empty(len(order), np.int64)
        counts[order] = np.concatenate([corpus.unpack(answers.column(name + suffix)[int(i)], np.int64) for i in rows])
        found.append(counts)
    return found


def _bucket(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    counts = np.where(two > 0, two, one)
    return np.where(counts > 0, np.log2(np.maximum(counts, 1)).astype(np.int64) + 1, 0) + DEPTH * (two > 0)


def _estimates(triple, two, pair, one, word, total: int, known: int) -> list:
    return [triple / np.maximum(two, 1), pair / np.maximum(one, 1), word / max(total, 1), 1 / (known + 1)]


def _learn_weights(answers: DataFrame, blocks: DataFrame, shards: int, total: int, held: int, known: int) -> np.ndarray:
    """Mixture weights for each bucket. Held-out triples stay in a table; only one sum for each
    bucket and estimate reaches the driver."""
    def gather(left: pa.Table, right: pa.Table) -> pa.Table:
        x = _ngrams(left, 0)
        words, pairs, triples = (a - own for a, own in zip(_answered(x, right, shards), _answered(x, right, shards, "_held")))
        some = np.empty(len(triples), np.int64)  # a token of each triple
        some[x["triples_at"]] = np.arange(len(x["triples_at"]))
        one, two = (c[some] for c in _contexts(x, words, pairs))
        pair, word = pairs[x["pairs_at"][some]], words[x["words_at"][some]]
        p = np.stack(np.broadcast_arrays(*_estimates(triples, two, pair, one, word, total - held, known))).astype(np.float32)
        seen = np.bincount(x["triples_at"], minlength=len(triples)).astype(np.float32)
        return pa.table({"buckets": pa.array([corpus.pack(_bucket(one, two).astype(np.uint8))], pa.binary()),
                         "seen": pa.array([corpus.pack(seen)], pa.binary()), "estimates": pa.array([corpus.pack(p.ravel())], pa.binary())})

    tuned = blocks.where(F.col("role") == TUNED)
    asked = answers.where(F.col("words_held").isNotNull())
    triples = corpus.keep_table(tuned.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(
        gather, "buckets binary, seen binary, estimates binary"), "held-out-triples")
    weights = np.tile(np.array([[0.3], [0.3], [0.3], [0.1]]), BUCKETS)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((ESTIMATES, BUCKETS))
        for batch in batches:
            for row in range(len(batch)):
                buckets = corpus.unpack(batch.column("buckets")[row], np.uint8)
                share = corpus.unpack(batch.column("estimates")[row], np.float32).reshape(ESTIMATES, -1) * weights[:, buckets]
                share *= corpus.unpack(batch.column("seen")[row], np.float32) / share.sum(axis=0)
                sums += np.stack([np.bincount(buckets, s, BUCKETS) for s in share])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(ESTIMATES * BUCKETS)), pa.array(sums.ravel())], ["cell", "mass"])

    for _ in range(ITERATIONS):
        sums = np.zeros(ESTIMATES * BUCKETS)
        for cell, mass in triples.mapInArrow(expect, "cell long, mass double").groupBy("cell").agg(F.sum("mass")).collect():
            sums[cell] = mass
        sums = sums.reshape(ESTIMATES, BUCKETS) + 1e-3  # keeps every estimate possible
        moved = sums / sums.sum(axis=0)
        moved[:, sums.sum(axis=0) < 1] = (sums.sum(axis=1) / sums.sum())[:, None]
        done = np.abs(moved - weights).max() < 1e-3
        weights = moved
        if done:
            break
    # A context never seen has nothing after it.
    weights[0, :DEPTH] = 0
    weights[1, 0] = 0
    if not total:
        weights[2] = 0
    return weights / weights.sum(axis=0)


def score_documents(docs: DataFrame, held_out, tuning) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), learning from those where ``held_out`` is false.

    ``held_out`` and ``tuning`` are boolean columns; training rows where ``tuning`` is true also
    serve to learn the mixture weights. Returns one row per row of ``docs``: doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score (add-one word frequencies) and score, both as
    log10 probabilities of the whole text.
    """
    shards = corpus.count_shards(docs)
    role = F.when(held_out, SCORED).when(tuning, TUNED).otherwise(TRAINED).cast("int")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), role.alias("role"))
    blocks = corpus.keep_table(rows.mapInArrow(_encode, BLOCK), "encoded-texts")
    asked = blocks.mapInArrow(_requests(shards), REQUEST)
    answers = corpus.keep_table(asked.groupBy("shard").applyInArrow(_add_up, ANSWER), "ngram-counts")
    known, total, held = (int(v or 0) for v in answers.agg(F.sum("known"), F.sum("total"), F.sum("held")).first())
    weights = _learn_weights(answers, blocks, shards, total, held, known)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        x = _ngrams(left, 0)
        words, pairs, triples = _answered(x, right, shards)
        one, two = _contexts(x, words, pairs)
        word = words[x["words_at"]]
        buckets = _bucket(one, two)
        p = np.zeros(len(word))
        for weight, estimate in zip(weights, _estimates(triples[x["triples_at"]], two, pairs[x["pairs_at"]], one, word, total, known)):
            p += weight[buckets] * estimate
        offsets = corpus.unpack(left.column("offsets")[0], np.int64)
        by_text = lambda v: np.add.reduceat(v, offsets[:-1])
        ids = left.column("doc_id").combine_chunks().flatten()
        same = lambda v, kind: pa.array([v] * len(ids), kind)
        return pa.table({
            "doc_id": ids, "held_out": same(left.column("role")[0].as_py() == SCORED, pa.bool_()),
            "n_tokens": pa.array(np.diff(offsets)), "n_known": pa.array(by_text((word > 0).astype(np.int64))),
            "train_tokens": same(total, pa.int64()),
            "base_score": pa.array(by_text(np.log10((word + 1) / (total + known + 1)))),
            "score": pa.array(by_text(np.log10(p)))})

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORES)


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model learned from six sevenths of them."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return score_documents(corpus.read_documents(spark, folder), fold % 7 == 2, F.floor(fold / 7) % 8 == 0)
