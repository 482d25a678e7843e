"""Benchmark items that appear inside documents, found by containment.

An item is short and may stand anywhere in a long document, where it is a vanishing share of the
text. Items are therefore partitioned by size, and for each partition a document is read as
overlapping windows of matching size, so that an item always lies whole in one window and makes up
a fair share of it. Items and windows meet if any of their MinHash values agree; each meeting is
then verified by the exact share of the item's word runs that the document contains.

A window can only agree with an item in a value that is some item's minimum, so only windows that
hold one of those few runs get a signature. Items of very few runs have too few minima to rely on and
are looked up by each of their runs.

Items are taken in blocks of fixed number, each sent to all tasks, and every block meets every
document. Defined cases: a null or empty item or text matches nothing; an item shorter than a run
matches only a text that consists of it. Repeated items are reported each time. Texts are read whole.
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

WORDS = 5
CONTAINED = 0.75
ITEMS_AT_ONCE = 20_000
FEW_RUNS = 8
TEXT_BYTES = 8 << 20
_FOUND = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("containment", T.DoubleType())]))


def _minima(codes: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """MinHash by one permutation: the smallest code in each bin that holds any."""
    at = (codes >> np.uint64(32)) % np.uint64(bins)
    order = np.lexsort((codes, at))
    at = at[order]
    first = np.concatenate([[True], at[1:] != at[:-1]])[:len(at)]
    return at[first], codes[order][first]


class _Index:
    """Items of one block, partitioned by size; each partition's sizes stay within a factor of two."""

    def __init__(self, ids: list, texts: pa.Array, width: int):
        codes, begins = corpus.shingle_codes(*corpus.word_codes(texts), width)
        self.ids = ids
        self.sets = [np.unique(codes[a:b]) for a, b in zip(begins[:-1], begins[1:])]
        # An item's place in a text spans as many runs as it has itself, repeated ones included.
        spans = np.diff(begins)
        self.partitions, self.short = {}, {}
        for item, runs in enumerate(self.sets):
            if len(runs) < FEW_RUNS:
                for code in runs.tolist():
                    self.short.setdefault(code, []).append(item)
            else:
                size = 1 << int(spans[item] - 1).bit_length()
                table = self.partitions.setdefault(size, {})
                for key in zip(*(x.tolist() for x in _minima(runs, 2 * size))):
                    table.setdefault(key, []).append(item)
        minima = np.array(sorted({code for t in self.partitions.values() for _, code in t} | self.short.keys()), np.uint64)
        self.minima = minima
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(minima & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def places(self, codes: np.ndarray) -> np.ndarray:
        """Positions of runs by which some item is looked up."""
        at = np.flatnonzero(self.maybe[(codes & np.uint64((1 << 20) - 1)).astype(np.int64)])
        return at[np.isin(codes[at], self.minima)]

    def search(self, codes: np.ndarray, places: np.ndarray, least: float) -> list[dict]:
        """Items contained in one text, given its runs and its places."""
        found = {item for code in codes[places].tolist() for item in self.short.get(code, ())}
        for size, table in self.partitions.items():
            # Windows of twice the size, starting at every multiple of it.
            for window in np.unique(np.concatenate([places // size, places // size - 1])).tolist():
                part = codes[max(window, 0) * size:(window + 2) * size]
                for key in zip(*(x.tolist() for x in _minima(part, 2 * size))):
                    found.update(table.get(key, ()))
        shares = ((item, float(np.isin(self.sets[item], codes).mean())) for item in sorted(found))
        return [{"item_id": self.ids[item], "containment": share} for item, share in shares if share >= least]


def find_items(docs: DataFrame, items: DataFrame, into: str = "leaked", width: int = WORDS, least: float = CONTAINED) -> DataFrame:
    """Add to every row of ``docs`` an array of the items (item_id, text) that its text contains,
    each with the share contained. A column of that name is replaced."""
    docs = docs.drop(into)
    columns = docs.columns
    schema = T.StructType([*docs.schema.fields, T.StructField(into, _FOUND)])
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    blocks = items.count() // ITEMS_AT_ONCE + 1

    def searching(index: _Index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in corpus.text_blocks(batches, limit=TEXT_BYTES):
                codes, begins = corpus.shingle_codes(*corpus.word_codes(batch.column("text")), width)
                places = index.places(codes)
                found = [[] for _ in range(len(batch))]
                owners = np.searchsorted(begins, places, "right") - 1
                for owner in np.unique(owners).tolist():
                    low, high = begins[owner], begins[owner + 1]
                    found[owner] = index.search(codes[low:high], places[owners == owner] - low, least)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:len(columns)], pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))],
                    [*columns, into])
        return run

    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        index = _Index(part.column("item_id").to_pylist(), part.column("text").combine_chunks(), width)
        searched = docs.select(*columns).mapInArrow(searching(index), schema)
        if block == 0:
            docs = searched
        else:
            earlier = docs.withColumnRenamed(into, "_earlier")
            keep = T.StructType([*earlier.schema.fields, T.StructField(into, _FOUND)])
            columns = earlier.columns
            docs = earlier.mapInArrow(searching(index), keep).withColumn(into, F.concat("_earlier", into)).drop("_earlier")
            columns = [c for c in columns if c != "_earlier"]
    return docs


def search_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share contained."""
    items = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
    docs = corpus.read_documents(spark, folder).select("doc_id", "text")
    return find_items(docs, items).select("doc_id", F.explode("leaked").alias("x")).select("doc_id", "x.*")
