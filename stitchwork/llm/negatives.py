"""Hard negatives: vectors of another label that score close below an anchor's positives.

Which vectors score highest with an anchor, within a range of scores, is found exactly without scoring
all of them. Vectors are dealt into buckets of similar length, and each bucket keeps, for every
coordinate, its vectors in order of that coordinate's share of their length. An anchor that needs a score
of at least t can only meet it in a bucket whose vectors are long enough, and there only with vectors
whose coordinates lie in a range around the anchor's own. The ranges of the anchor's largest coordinates
(its focus) are cut out of the sorted lists and intersected; what is left is scored exactly.

The same search serves twice: for the positives, where a first look into some buckets gives each anchor
the score to beat in the others, and for the negatives, where the positives' scores set the range.
Anchors meet buckets in blocks of fixed size, so no task holds a whole label or length.

Defined cases: rows without id or label, or whose vector is null or holds a null, NaN or infinity, take
no part. Rows that repeat an id count once (the one with the lowest label and vector). Shorter vectors
count as padded with zeros. Equal scores go by id. An anchor without positives, or a positive without
negatives, gives no rows. Components are whole numbers; scores must fit 63 bits.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchwork.llm import corpus

POSITIVES = 5
NEGATIVES = 3
# Vectors in a bucket, and anchors that meet it at once.
BUCKET_ROWS = 16384
BLOCK_ANCHORS = 4096
FOCUS = 3
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def whole_vectors(rows: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Usable rows of ``rows`` (vec_id, label, and the vector) as vec_id, label and vector, whose
    components are floor(scale * x)."""
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (rows.where(usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("x")).select("vec_id", "x.*"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _length(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x))


def length_buckets(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The vectors with their length, in buckets of similar length, all of one width; and the number of
    buckets. Where many vectors have the same length, ids tell their buckets apart."""
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    buckets = count // BUCKET_ROWS + 1
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width or 0) - F.size("vector")))
    rows = vectors.withColumn("vector", padded).withColumn("length", _length(F.col("vector")))
    rows = rows.repartitionByRange(buckets, "length", "vec_id").withColumn("bucket", F.spark_partition_id())
    rows = corpus.keep_table(rows, "length-buckets")
    return rows, (rows.agg(F.max("bucket")).first()[0] or 0) + 1


class _Bucket:
    """Vectors of similar length with a sorted list for each coordinate."""

    def __init__(self, rows: pa.Table):
        order = np.argsort(rows.column("vec_id").to_numpy())
        self.ids, self.labels = rows.column("vec_id").to_numpy()[order], rows.column("label").to_numpy()[order]
        lengths = rows.column("length").to_numpy()[order]
        self.vectors = _matrix(rows.column("vector"), len(rows.column("vector")[0]))[order]
        self.top, self.low = lengths.max(), lengths.min()
        shares = self.vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(shares, axis=0).astype(np.int32).T
        self.shares = np.take_along_axis(shares.T, self.order, axis=1)

    def candidates(self, anchor: np.ndarray, length: float, least: int) -> np.ndarray | None:
        """Places of all vectors that may score ``least`` or more; None for the whole bucket."""
        if least <= 0 or not length:
            return None if least <= 0 else np.empty(0, np.int64)
        cosine = least / (length * self.top) - 1e-9
        if cosine > 1:
            return np.empty(0, np.int64)
        share = anchor / length
        focus = np.argsort(-np.abs(share))[:FOCUS]
        slack = np.sqrt(np.maximum(1 - share[focus] ** 2, 0) * (1 - cosine ** 2)) + 1e-9
        met = np.zeros(len(self.ids), np.int8)
        used = 0
        for f, x, s in zip(focus, share[focus], slack):
            # The shares within the angle of the least cosine; they reach the end of the axis if that lies within it.
            low = -1.0 if -x >= cosine else x * cosine - s
            high = 1.0 if x >= cosine else x * cosine + s
            a, b = np.searchsorted(self.shares[f], [low, high + 1e-12])
            if b - a < len(met):
                met[self.order[f, a:b]] += 1
                used += 1
        return np.flatnonzero(met == used) if used else None


def _search(anchors: pa.Table, rows: pa.Table, same: bool, most: int) -> pa.Table:
    """For each anchor and range of scores, the bucket's best vectors of the same or another label."""
    out = {name: [] for name in ("anchor_id", "range", "vec_id", "score")}
    if len(anchors) and len(rows):
        bucket = _Bucket(rows)
        vectors = _matrix(anchors.column("vector"), bucket.vectors.shape[1])
        lengths = anchors.column("length").to_numpy()
        if max(lengths.max(), 1) * max(bucket.top, 1) < 1 << 52:  # exact, and faster, in floating point
            vectors, bucket.vectors = vectors.astype(np.float64), bucket.vectors.astype(np.float64)
        columns = [anchors.column(c).to_pylist() for c in ("anchor_id", "label", "lows", "highs")]
        for anchor, length, name, label, lows, highs in zip(vectors, lengths, *columns):
            at = bucket.candidates(anchor, length, min(lows))
            if at is None:
                at = np.arange(len(bucket.ids))
            at = at[((bucket.labels[at] == label) == same) & (bucket.ids[at] != name)]
            scores = (bucket.vectors[at] @ anchor).astype(np.int64)
            for k, (low, high) in enumerate(zip(lows, highs)):
                fits = np.flatnonzero((scores >= low) & (scores <= high))
                if len(fits) > most:
                    fits = fits[scores[fits] >= np.partition(scores[fits], -most)[-most]]
                    fits = fits[np.argsort(-scores[fits], kind="stable")][:most]
                out["anchor_id"] += [name] * len(fits)
                out["range"] += [k] * len(fits)
                out["vec_id"].append(bucket.ids[at[fits]])
                out["score"].append(scores[fits])
    join = lambda parts: np.concatenate([np.empty(0, np.int64), *parts])
    return pa.table({"anchor_id": pa.array(out["anchor_id"], pa.int64()), "range": pa.array(out["range"], pa.int32()),
                     "vec_id": join(out["vec_id"]), "score": join(out["score"])})


def best_matches(anchors: DataFrame, rows: DataFrame, same: bool, most: int, deal: Column) -> DataFrame:
    """The ``most`` highest-scoring vectors for each anchor and range, among the buckets it is dealt to.

    ``anchors`` has anchor_id, label, vector, length, and arrays lows and highs (the ranges); ``deal`` is
    the array of its buckets. Returns anchor_id, range (a place in the arrays), vec_id and score.
    """
    blocks = anchors.count() // BLOCK_ANCHORS + 1
    tops = rows.groupBy("bucket").agg(F.max("length").alias("top"))
    block = lambda name: F.pmod(F.xxhash64(name), F.lit(blocks)).alias("block")
    # Buckets too short for an anchor's least score are left out before anything is sent.
    sent = (anchors.select("*", block("anchor_id"), F.explode(deal).alias("bucket")).join(tops, "bucket")
            .where(F.col("length") * F.col("top") * (1 + 1e-9) >= F.array_min("lows")).drop("top"))
    met = rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = sent.groupBy("bucket", "block").cogroup(met.groupBy("bucket", "block")).applyInArrow(
        lambda a, b: _search(a, b, same, most), "anchor_id long, range int, vec_id long, score long")
    return _best(found, most)


def _best(found: DataFrame, most: int) -> DataFrame:
    listed = found.groupBy("anchor_id", "range").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("below"), "vec_id"))), 1, most).alias("best"))
    return listed.select("anchor_id", "range", F.explode("best").alias("x")).select(
        "anchor_id", "range", "x.vec_id", (-F.col("x.below")).alias("score"))


def nearest_of_label(anchors: DataFrame, rows: DataFrame, buckets: int, most: int = POSITIVES) -> DataFrame:
    """Each anchor's highest-scoring other vectors of its label: anchor_id, vec_id and score."""
    ranged = lambda low: (F.array(low).alias("lows"), F.array(F.lit(HIGHEST)).alias("highs"))
    wide = anchors.select("*", *ranged(F.lit(LOWEST)))
    # One bucket, not the same for all anchors, gives the score to beat in the others.
    home = F.pmod(F.xxhash64("anchor_id"), F.lit(buckets)).cast("int")
    first = corpus.keep_table(best_matches(wide, rows, True, most, F.array(home)), "first-positives")
    known = first.groupBy("anchor_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    beat = F.when(F.col("n") == most, F.col("least")).otherwise(F.lit(LOWEST))
    narrow = anchors.join(known, "anchor_id", "left").select(*anchors.columns, *ranged(beat))
    others = F.array_remove(F.sequence(F.lit(0), F.lit(buckets - 1)), home)
    return _best(first.unionByName(best_matches(narrow, rows, True, most, others)), most).drop("range")


def mine_negatives(vectors: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives for each anchor and positive.

    ``vectors`` has vec_id, label and vector (whole numbers); ``anchor`` tells which are anchors. A
    negative has another label and a score between the given percentages of the positive's.
    """
    rows, buckets = length_buckets(vectors)
    anchors = corpus.keep_table(rows.where(anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector", "length"), "anchors")
    near = corpus.keep_table(nearest_of_label(anchors, rows, buckets, positives), "positives")
    low, high = (F.lit(p).cast("decimal(20,0)") * F.col("score") for p in percent)
    hundred = F.lit(100).cast("decimal(20,0)")
    # A range without whole numbers is left out; so is that of a positive below zero.
    near = near.withColumns({"low": F.ceil(low / hundred).cast("long"), "high": F.floor(high / hundred).cast("long")}).where("low <= high")
    ranges = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("vec_id", "score", "low", "high"))).alias("near"))
    asked = anchors.join(ranges, "anchor_id").select("*", F.col("near.low").alias("lows"), F.col("near.high").alias("highs"))
    found = best_matches(asked.drop("near"), rows, False, negatives, F.sequence(F.lit(0), F.lit(buckets - 1)))
    listed = found.groupBy("anchor_id", "range").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))).alias("best"))
    return (listed.join(ranges, "anchor_id").select("anchor_id", F.col("near")[F.col("range")].alias("near"), F.posexplode("best").alias("pos", "x"))
            .select("anchor_id", F.col("near.vec_id").alias("positive_id"), (F.col("pos") + 1).alias("rank"),
                    F.col("x.vec_id").alias("negative_id"), F.col("near.score").alias("positive_score"), (-F.col("x.below")).alias("negative_score")))


def mine_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector. Every seventh is relabelled first, so that close
    vectors of another label exist."""
    rows = whole_vectors(spark.read.parquet(os.path.join(folder, "embeddings.parquet")))
    moved = F.when(F.pmod("vec_id", F.lit(7)) == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(rows.withColumn("label", moved), F.pmod("vec_id", F.lit(50)) == 0)
