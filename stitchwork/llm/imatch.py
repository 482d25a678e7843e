"""Document fingerprints from the terms of middling rarity.

Terms that most documents use say little, and very rare ones are often slips, so only terms within a
band of document frequency count. Such a lexicon is split at random into subsets, and each subset's
terms in a document are hashed together, in order and once each. An edit changes the hashes of the
subsets it touches and leaves the others, so the share of equal hashes tells how alike two texts are.

Long documents thin the lexicon by powers of two, so that a subset always holds few of their terms.
A fingerprint has the hashes at two neighbouring degrees of thinning, so texts of similar length can
be compared. One more hash covers all terms in the band, thinned or not: fingerprints are equal only
if all these terms are.

Defined cases: a text without terms in the band is described by all its terms. A null or empty text
has an empty fingerprint, which is like no other. Equal texts have equal fingerprints. Repeated rows
are each described. Texts are read whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from stitchwork.llm import corpus

# Shares of all documents in which a term of the lexicon occurs. The lower one bounds the lexicon:
# it has at most the mean number of distinct terms in a document, divided by this share.
RAREST, COMMONEST = 0.0002, 0.05
SUBSETS = 48
TERMS = 24  # and up to twice as many in a document, after thinning
NEIGHBOURS = 256  # consecutive doc_ids handled together
GROUPED = 4096
NO_ID = -(1 << 62)


def _owned(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text, in order, with the text's position."""
    codes, offsets = corpus.word_codes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((codes, owner))
    codes, owner = codes[order], owner[order]
    fresh = np.ones(len(codes), bool)
    fresh[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    return codes[fresh], owner[fresh]


def learn_lexicon(docs: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> np.ndarray:
    """Codes of the terms whose document frequency over all of ``docs`` lies in the band, sorted."""
    shards = corpus.count_shards(docs)
    total = docs.count()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.text_blocks(batches):
            codes, seen = np.unique(_owned(batch.column("text"))[0], return_counts=True)
            order, begins = corpus.by_shard(codes, shards)
            cut = lambda v: pa.array([v[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(shards, dtype=np.int32)), cut(codes[order]), cut(seen[order].astype(np.uint32))],
                ["shard", "codes", "seen"])

    def choose(group: pa.Table) -> pa.Table:
        join = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in group.column(name)])
        codes, at = np.unique(join("codes", np.uint64), return_inverse=True)
        seen = np.bincount(at, join("seen", np.uint32), len(codes))
        return pa.table({"code": codes[(seen >= rarest * total) & (seen <= max(1, commonest * total))].view(np.int64)})

    counted = docs.select("text").mapInArrow(count, "shard int, codes binary, seen binary")
    found = counted.groupBy("shard").applyInArrow(choose, "code long").toArrow().column("code")
    return np.sort(found.to_numpy().view(np.uint64))


def fingerprint(terms: np.ndarray) -> bytes:
    """The fingerprint of a text with these distinct terms: the degree of thinning, three bytes for
    each subset at this degree and the next, then eight for all terms together."""
    if not len(terms):
        return b""
    degree = max(0, int(len(terms) // TERMS).bit_length() - 1)
    out = [bytes([degree])]
    for thinned in (degree, degree + 1):
        kept = terms[(terms & np.uint64((1 << thinned) - 1)) == 0]
        hashes = np.zeros(SUBSETS, np.uint64)
        np.add.at(hashes, ((kept >> np.uint64(40)) % np.uint64(SUBSETS)).astype(np.int64), corpus.mix(kept))
        hashes = np.where(hashes > 0, (hashes >> np.uint64(40)) | np.uint64(1), np.uint64(0))
        out.append(hashes.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes())
    out.append(corpus.mix(terms).sum(dtype=np.uint64).astype("<u8").tobytes())
    return b"".join(out)


def likeness(a: bytes, b: bytes) -> float:
    """Share of equal hashes among the subsets that either text uses, at the highest common degree,
    and the hash of all terms: 1 only if all terms are equal."""
    if not a or not b or abs(a[0] - b[0]) > 1:
        return 0.0
    degree = min(a[0], b[0]) + 1
    x, y = (np.frombuffer(f, np.uint8, 3 * SUBSETS, 1 + 3 * SUBSETS * (degree - f[0])).reshape(-1, 3) for f in (a, b))
    used = x.any(axis=1) | y.any(axis=1)
    return float(((x == y).all(axis=1)[used].sum() + (a[-8:] == b[-8:])) / (used.sum() + 1))


def fingerprints(texts: pa.Array, lexicon: np.ndarray) -> list[bytes]:
    codes, owner = _owned(texts)
    at = np.minimum(np.searchsorted(lexicon, codes), max(len(lexicon) - 1, 0))
    known = lexicon[at] == codes if len(lexicon) else np.zeros(len(codes), bool)
    chosen = known | (np.bincount(owner[known], minlength=len(texts)) == 0)[owner]
    codes, begins = codes[chosen], np.searchsorted(owner[chosen], np.arange(len(texts) + 1))
    return [fingerprint(codes[a:b]) for a, b in zip(begins[:-1], begins[1:])]


def _with_followers(docs: DataFrame) -> DataFrame:
    """Rows by runs of neighbouring doc_ids, each run with the first row of the next run as guest.
    The last run's guest is the first row of all."""
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    run = F.floor(F.col("doc_id") / NEIGHBOURS)
    runs = docs.groupBy(run.alias("run")).agg(F.min("doc_id").alias("head")).withColumn("part", F.floor(F.col("run") / GROUPED))
    runs = corpus.keep_table(runs, "id-runs")
    inside = Window.partitionBy("part").orderBy("run")
    # One row for each million doc_ids or so.
    parts = runs.groupBy("part").agg(F.min("run").alias("first")).withColumn("all", F.lit(0))
    across = Window.partitionBy("all").orderBy("part")
    parts = parts.select("part", F.coalesce(F.lead("first").over(across), F.min("first").over(Window.partitionBy("all"))).alias("next_part"))
    before = (runs.withColumn("next", F.lead("run").over(inside)).join(parts, "part")
              .select(F.col("run").alias("guest_of"), F.coalesce("next", "next_part").alias("run")))
    heads = corpus.keep_table(runs.select("run", "head").join(before, "run").select(F.col("head").alias("doc_id"), "guest_of"), "run-heads")
    place = lambda at, guest: F.struct(at.alias("run"), F.lit(guest).alias("guest"))
    places = F.array_compact(F.array(place(run, False), F.when(F.col("guest_of").isNotNull(), place(F.col("guest_of"), True))))
    return docs.join(heads, "doc_id", "left").select("doc_id", "text", F.explode(places).alias("at")).select("doc_id", "text", "at.*")


def fingerprint_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how it fares when the last quarter of the text is replaced
    by the beginning of the next document: the likeness to the edited text and to the next document."""
    docs = corpus.read_documents(spark, folder).select("doc_id", "text")
    lexicon = learn_lexicon(docs)

    def compare(group: pa.Table) -> pa.Table:
        rows = sorted(zip(group.column("guest").to_pylist(), group.column("doc_id").to_pylist(),
                          (t or "" for t in group.column("text").to_pylist())))
        own = sum(not guest for guest, _, _ in rows)
        ids, texts = [r[1] for r in rows[:own]], [r[2] for r in rows[:own + 1]]
        edited = [t[:len(t) - len(t) // 4] + after[:len(t) // 4] for t, after in zip(texts, texts[1:])]
        prints = fingerprints(pa.array(texts + edited, pa.large_string()), lexicon)
        first, second = prints[:own + 1], prints[own + 1:]
        return pa.table({
            "doc_id": pa.array([None if i == NO_ID else i for i in ids], pa.int64()),
            "n_chars": pa.array([len(t) for t in texts[:own]], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array([f.hex() for f in first[:own]], pa.string()),
            "edited_fingerprint": pa.array([f.hex() for f in second], pa.string()),
            "near_edited": pa.array([likeness(a, b) for a, b in zip(first, second)], pa.float64()),
            "near_next": pa.array([likeness(a, b) for a, b in zip(first, first[1:])], pa.float64())})

    return _with_followers(docs).groupBy("run").applyInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
