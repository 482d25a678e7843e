"""Passages that repeat across or within documents.

Texts are cut into short paragraphs where a hash of the words is smallest in its surroundings, so a
repeated passage is cut alike wherever it stands, in the middle of a line too. Paragraphs get MinHash
values over runs of five words, and each value alone is a band, which finds paragraphs of 75 percent
similarity with high recall. Colliding paragraphs are verified by exact Jaccard similarity, and
linked ones form components; all but a component's first paragraph are to be removed. Each is first
compared with two leaders of its bands; bands that then still hold several components, as those of
common phrases do, are compared pair by pair. Only links that join components leave a task.

Most paragraphs collide with none. One bitmap marks the band values of paragraphs that occur twice in
the corpus, another those that unlike paragraphs share. Only paragraphs that hit either are written,
and only those that hit the second, which may have near copies, with their runs. Each value has two
bits, and the bitmaps grow with the corpus up to a limit, so that few paragraphs hit them by chance.

Defined cases: a null or empty text has no passages. A repeated row's text is a repeated passage.
Texts are read whole. Passages shorter than ``LEAST_WORDS`` are left alone, as common phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from stitchwork.llm import corpus
from stitchwork.llm.components import connected_components
from stitchwork.llm.set_join import link_small

WORDS = 5
PERCENT = 75
REACH = 4  # a cut is the smallest hash among so many words to either side
# At 75 percent similarity a band of one value collides with probability 0.75, so four miss 0.4 percent.
BANDS = 4
LEAST_WORDS = 20
# The bitmaps have 2**26 to 2**29 bits; fuller ones only let more paragraphs through.
BIT_COUNTS = 26, 29
OWN_BITS = np.uint64(24)
TEXT_BYTES = 4 << 20


def _paragraphs(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Runs of words, where each paragraph begins among them, its text, its first word's place in
    the text, its digest, and its band values."""
    codes, offsets = corpus.word_codes(texts)
    runs, begins = corpus.shingle_codes(codes, offsets, WORDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(begins))
    # Texts are set apart, so that one's words cannot move another's cuts.
    places = np.arange(len(runs)) + owner * REACH + REACH
    spread = np.full(len(runs) + (len(texts) + 2) * REACH, ~np.uint64(0))
    hashes = corpus.mix(codes[offsets[owner] + np.arange(len(runs)) - begins[owner]]) if len(runs) else runs
    spread[places] = hashes
    cut = np.ones(len(runs), bool)
    for step in range(1, REACH + 1):
        cut &= (hashes < spread[places - step]) & (hashes <= spread[places + step])
    cut[begins[:-1][np.diff(begins) > 0]] = True
    starts = np.flatnonzero(cut)
    if not len(starts):
        return runs, starts, starts, starts, runs, np.empty((BANDS, 0), np.uint64)
    bands = np.stack([corpus.mix(np.minimum.reduceat(corpus.mix(runs + np.uint64(7919 * k + 1)), starts)) for k in range(BANDS)])
    digests = corpus.mix(np.add.reduceat(corpus.mix(runs), starts))
    return runs, starts, owner[starts], starts - begins[owner[starts]], digests, bands


def places(bands: np.ndarray, bit_count: int) -> np.ndarray:
    """The two bits of each band value. Both follow its first bits, so neighbouring values share a piece of the bitmap."""
    first = bands >> np.uint64(64 - bit_count)
    return np.stack([first, first >> np.uint64(13) << np.uint64(13) | bands >> OWN_BITS & np.uint64(8191)]).astype(np.int64)


def hits(bitmaps: np.ndarray, bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which paragraphs may have exact copies, and which may have near ones."""
    bits = places(bands, bitmaps.shape[1].bit_length() + 2)
    again, unlike = (bitmaps[:, bits // 8] >> (bits % 8).astype(np.uint8) & 1).all(axis=1)
    return again.all(axis=0), unlike.any(axis=0)  # an exact copy shares all bands


def _shared_bands(docs: DataFrame, shards: int) -> np.ndarray:
    """Two bitmaps of band values: those of paragraphs that occur at least twice in the corpus, and
    those of at least two different paragraphs.

    A band value travels as 40 bits of its own and 24 of its paragraph's digest.
    """
    bit_count = min(max(BIT_COUNTS[0], shards.bit_length() + 20), BIT_COUNTS[1])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.text_blocks(batches, limit=2 * TEXT_BYTES):
            digests, bands = _paragraphs(batch.column("text"))[-2:]
            values, seen = np.unique(bands >> OWN_BITS << OWN_BITS | digests >> np.uint64(40), return_counts=True)
            _, begins = corpus.by_shard(values, shards)
            parts = [slice(a, b) for a, b in zip(begins[:-1], begins[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(shards, dtype=np.int32)), pa.array([corpus.pack_codes(values[x]) for x in parts], pa.binary()),
                 pa.array([corpus.pack(seen[x] > 1) for x in parts], pa.binary())], ["shard", "bands", "again"])

    def mark(group: pa.Table) -> pa.Table:
        values = np.concatenate([corpus.unpack_codes(x) for x in group.column("bands")])
        again = np.concatenate([corpus.unpack(x, bool) for x in group.column("again")])
        distinct, at = np.unique(values, return_inverse=True)
        unlike = np.flatnonzero(distinct[1:] >> OWN_BITS == distinct[:-1] >> OWN_BITS)
        twice = np.flatnonzero(np.bincount(at, 1 + again, len(distinct)) > 1)
        lows, parts = [], []
        for found in (twice, unlike):
            bits = places(distinct[found], bit_count).ravel()
            low = int(bits.min(initial=1 << bit_count)) // 8
            part = np.zeros(int(bits.max(initial=0)) // 8 - low + 1 if len(bits) else 0, np.uint8)
            np.bitwise_or.at(part, bits // 8 - low, (1 << (bits % 8)).astype(np.uint8))
            lows.append(low)
            parts.append(part.tobytes())
        return pa.table({"which": pa.array([0, 1]), "low": pa.array(lows), "part": pa.array(parts, pa.binary())})

    sent = docs.select("text").mapInArrow(send, "shard int, bands binary, again binary")
    bitmaps = np.zeros((2, 1 << (bit_count - 3)), np.uint8)
    # The parts are neighbouring pieces of bitmaps of limited size.
    for which, low, part in sent.groupBy("shard").applyInArrow(mark, "which long, low long, part binary").toLocalIterator():
        bitmaps[which, low:low + len(part)] |= np.frombuffer(part, np.uint8)
    return bitmaps


def link_paragraphs(sets: DataFrame, shards: int) -> DataFrame:
    """Components (node, component) of distinct paragraphs (key, bands, runs) that share a band and
    are similar."""
    sets = corpus.keep_table(sets.select("key", "bands", "runs"), "distinct-paragraphs")
    files = sets.select("key", F.explode("bands").alias("file"))
    return connected_components(link_small(files, sets, shards, PERCENT))


def repeated_passages(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Repeated passages of all rows of ``docs`` (doc_id, text), those kept included.

    One row per passage: doc_id, start and end (words of the text, end exclusive), first_doc_id (the
    smallest doc_id that holds some of it) and removed, false for the occurrence that stays.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shards = corpus.count_shards(docs)
    bitmaps = _shared_bands(docs, shards)

    def colliding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.text_blocks(batches, limit=TEXT_BYTES):
            runs, starts, owner, at, digests, bands = _paragraphs(batch.column("text"))
            again, near = hits(bitmaps, bands)
            hit = np.flatnonzero(again | near)
            ends = np.append(starts[1:], len(runs))
            values = bands[:, hit].view(np.int64).T.tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner[hit])), pa.array(at[hit]), pa.array((ends - starts)[hit]),
                 pa.array(digests[hit].view(np.int64)), pa.array([v if near[i] else None for i, v in zip(hit, values)], pa.list_(pa.int64())),
                 pa.array([np.unique(runs[starts[i]:ends[i]]).tobytes() if near[i] else None for i in hit], pa.binary())],
                ["doc_id", "at", "n", "key", "bands", "runs"])

    found = corpus.keep_table(docs.mapInArrow(
        colliding, "doc_id long, at long, n long, key long, bands array<long>, runs binary"), "colliding-paragraphs")
    sets = found.where("runs is not null").groupBy("key").agg(F.first("bands").alias("bands"), F.first("runs").alias("runs"))
    labels = link_paragraphs(sets, shards).withColumnRenamed("node", "key")
    members = (found.select("doc_id", "at", "n", "key").join(labels, "key", "left")
               .withColumn("component", F.coalesce("component", "key")).drop("key"))
    members = corpus.keep_table(members, "paragraph-components")
    first = (members.groupBy("component").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("held")).where("held > 1"))
    repeated = members.join(first, "component").select(
        "doc_id", "at", (F.col("at") + F.col("n")).alias("end"), F.col("first.doc_id").alias("first_doc_id"),
        (~F.struct("doc_id", "at").eqNullSafe(F.col("first"))).alias("removed")).repartition("doc_id").distinct()
    along = Window.partitionBy("doc_id").orderBy("at")
    apart = F.coalesce((F.lag("end").over(along) != F.col("at")) | (F.lag("removed").over(along) != F.col("removed")), F.lit(True))
    spans = repeated.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along))
    return (spans.groupBy("doc_id", "span").agg(F.min("at").alias("start"), F.max("end").alias("end"),
                                                F.min("first_doc_id").alias("first_doc_id"), F.first("removed").alias("removed"))
            .where(F.col("end") - F.col("start") >= least).drop("span"))


def find_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every repeated passage of the documents."""
    return repeated_passages(corpus.read_documents(spark, folder))
