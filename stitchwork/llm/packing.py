"""Packing documents into shards by best fit, keeping copies of one text together.

All rows with the same text form a group that no shard boundary may cut. Groups enter in order of
falling size, each into the shard whose remaining capacity fits it most tightly; a new shard opens
only when none fits.

The packing itself handles few items, whatever the corpus holds: only groups above a small fraction
of a shard are placed by themselves (there can be no more of them than fractions), and all smaller
groups travel in parcels, whose number is fixed by the number of shards and to which a hash of the
text assigns them.

Defined cases: a null text has the size of the row overhead alone, and null texts form one group.
Repeated rows are packed each time. A group larger than the capacity gets a shard of its own. An empty table
gives an empty result. Other columns of the input are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from stitchwork.llm import corpus

ROW_OVERHEAD = 8
# Parcels for each shard; a group above this fraction of a shard is placed by itself.
PARCELS = 64
# Rows numbered in one task.
RUN_ROWS = 50_000


def best_fit(sizes: dict, capacity: int) -> dict:
    """Shard of each item, opening as few shards of ``capacity`` as best-fit-decreasing needs.

    Open shards are kept ordered by remaining capacity, so the tightest is found by bisection.
    """
    room: list[tuple[int, int]] = []
    placed = {}
    for item in sorted(sizes, key=lambda k: (-sizes[k], k)):
        at = bisect_left(room, (sizes[item], -1))
        left, shard = room.pop(at) if at < len(room) else (max(capacity, sizes[item]), len(room))
        placed[item] = shard
        insort(room, (left - sizes[item], shard))
    return placed


def fit_shards(sizes: dict, shards: int) -> dict:
    """Best fit at the smallest capacity, to one part in a thousand, that needs at most ``shards``.
    A larger group fills a shard alone and does not raise the others' capacity."""
    capacity = -(-sum(sizes.values()) // shards)
    while max((placed := best_fit(sizes, capacity)).values(), default=0) >= shards:
        capacity += capacity // 1000 + 1
    return placed


def pack_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text) a shard below ``shards`` and a slot in it.

    Shards come out nearly equal in bytes. Returns doc_id, size, text_crc32, shard and slot; slots
    run from 0 without gaps in each shard.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    rows = corpus.keep_table(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("copies")), "text-sizes")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    groups = rows.groupBy("copies").agg(F.sum("size").alias("size"))
    large = F.col("size") * shards * PARCELS >= total
    parcel = F.pmod("copies", F.lit(shards * PARCELS))
    items = (groups.groupBy(F.when(large, F.col("copies")).alias("copies"), F.when(~large, parcel).alias("parcel"))
             .agg(F.sum("size").alias("size")))
    sizes = {(copies is None, parcel if copies is None else copies): size for copies, parcel, size in items.collect()}
    placed = fit_shards(sizes, shards)
    # Both tables have at most shards * PARCELS rows.
    alone = spark.createDataFrame([(k, s) for (small, k), s in placed.items() if not small], "copies long, own_shard int")
    shared = spark.createDataFrame([(k, s) for (small, k), s in placed.items() if small], "parcel long, parcel_shard int")
    rows = (rows.withColumn("parcel", parcel)
            .join(F.broadcast(alone), "copies", "left").join(F.broadcast(shared), "parcel", "left")
            .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "parcel_shard").alias("shard"),
                    F.pmod(F.xxhash64("doc_id", "copies"), F.lit(count // RUN_ROWS + 1)).alias("run")))
    runs = rows.groupBy("shard", "run").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "run", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("slot", F.row_number().over(inside) - 1).join(runs, ["shard", "run"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("first")).alias("slot")))


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    packed = pack_documents(corpus.read_documents(spark, folder), shards=24)
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
