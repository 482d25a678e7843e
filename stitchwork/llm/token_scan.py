"""Token counts of the documents in flat token files.

A token file is nothing but token ids of fixed width, one document after another, each closed by an
end-of-document id. There is no index, so documents are found by searching for that id. Files are cut
into blocks of fixed length that are searched independently, all positions at once. A document that
crosses blocks is put together from the blocks' ends by running sums over one summary row a block.

Defined cases: two end ids in a row enclose a document of no tokens. Tokens after the last end id are
an unfinished document, reported as such. An empty file has no documents. A file whose length is not
a multiple of the token width is an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from stitchwork.llm import corpus

BLOCK_TOKENS = 4 << 20
# Blocks whose summaries one task adds up; their sums are then added up in turn.
SPAN = 4096


def scan_tokens(spark: SparkSession, folder: str, end_id: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the ``*.tokens`` files in ``folder``: file, ordinal (from 0 in its
    file), start (its first token's position), n_tokens (without the end id) and finished."""
    width = np.dtype(dtype).itemsize
    # Only names and lengths are listed here; contents are read in the tasks, block by block.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder).select("path", "length")
    blocks = files.where("length > 0").select(
        "path", "length", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / (block_tokens * width)))).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, block in zip(*(c.to_pylist() for c in batch.columns)):
                if length % width:
                    raise ValueError(f"{path} has {length} bytes, not a multiple of {width}")
                first = block * block_tokens
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    tokens = np.frombuffer(file.read_at(min(block_tokens * width, length - first * width), first * width), dtype)
                ends = np.flatnonzero(tokens == end_id) + first
                last = first + len(tokens) == length // width
                closed = np.ones(len(ends), bool)
                if last and (not len(ends) or ends[-1] + 1 < length // width):
                    ends, closed = np.append(ends, length // width), np.append(closed, False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block], pa.int64()), pa.array([ends.astype(np.int64).tobytes()], pa.binary()),
                     pa.array([len(ends)], pa.int64()), pa.array([int(ends[-1]) if len(ends) else None], pa.int64()), pa.array([bool(closed.all())])],
                    ["path", "block", "ends", "found", "last_end", "closed"])

    spread = blocks.repartition(F.col("path"), F.col("block"))
    found = corpus.keep_table(spread.mapInArrow(
        search, "path string, block long, ends binary, found long, last_end long, closed boolean"), "block-ends")

    # What lies before each block: documents ended so far, and where the last of them ended.
    summary = found.select("path", "block", "found", "last_end", F.floor(F.col("block") / SPAN).alias("span"))
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    spans = summary.groupBy("path", "span").agg(F.sum("found").alias("found"), F.max("last_end").alias("last_end"))
    over = before("path").orderBy("span")
    spans = spans.select("path", "span", F.sum("found").over(over).alias("earlier"), F.max("last_end").over(over).alias("earlier_end"))
    over = before("path", "span").orderBy("block")
    carried = (summary.withColumn("near", F.sum("found").over(over)).withColumn("near_end", F.max("last_end").over(over))
               .join(spans, ["path", "span"])
               .select("path", "block", (F.coalesce("near", F.lit(0)) + F.coalesce("earlier", F.lit(0))).alias("ordinal"),
                       F.coalesce("near_end", "earlier_end", F.lit(-1)).alias("previous")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, ends, closed, ordinal, previous in zip(*(batch.column(c).to_pylist() for c in ("path", "ends", "closed", "ordinal", "previous"))):
                ends = np.frombuffer(ends, np.int64)
                starts = np.concatenate([[previous], ends[:-1]]) + 1
                finished = np.ones(len(ends), bool)
                finished[-1:] = closed
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(ends), pa.string()), pa.array(ordinal + np.arange(len(ends))), pa.array(starts),
                     pa.array(ends - starts), pa.array(finished)], ["file", "ordinal", "start", "n_tokens", "finished"])

    return (found.where("found > 0").join(carried, ["path", "block"])
            .mapInArrow(count, "file string, ordinal long, start long, n_tokens long, finished boolean"))
