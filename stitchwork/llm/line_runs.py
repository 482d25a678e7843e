"""Removal of lines that many documents share, keeping each in the last document that holds it.

Documents are taken in batches, from the highest doc_id down. What has been seen is kept as levels of
sorted runs: each run is a table of line hashes, bucketed and sorted by hash. A new batch is
merge-anti-joined with the runs, which leaves the lines seen for the first time; these stay in the
document that holds them and form a new run. Once a level is full, its runs are merged into one run of
the next level, so few runs are open at any time and each hash is rewritten once per level.

Only lines that enough documents hold go through the runs; how many documents hold a line is counted
first, over the whole corpus. All work is DataFrame expressions. Texts are read where they lie; what is
shuffled is hashes, and the texts of documents that lose lines.

Defined cases: a null or empty text is one empty line. Rows that repeat a doc_id count as one document.
A row without doc_id ranks below all others. Lines are told apart by 64-bit hashes. Other columns of
the input are kept as they are; a column named like a new one is replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchwork.llm import corpus
from stitchwork.session import scratch_path

LENGTH = 40
DOCUMENTS = 5
BATCHES = 4
# Runs of one level that are merged into one of the next.
FAN = 3
NO_ID = -(1 << 63)
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class SortedRuns:
    """Keys seen so far with what was noted for each, as levels of sorted runs in the shared folder."""

    def __init__(self, spark: SparkSession, buckets: int, fan: int = FAN):
        self.spark, self.buckets, self.fan = spark, buckets, fan
        self.levels: list[list[str]] = []

    def _write(self, rows: DataFrame) -> str:
        name = f"run_{uuid.uuid4().hex}"
        (rows.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key")
         .option("path", scratch_path(self.spark, "sorted-run")).saveAsTable(name))
        return name

    def unseen(self, rows: DataFrame) -> DataFrame:
        """The rows whose key no run holds."""
        rows = rows.repartition(self.buckets, "key")
        for run in (run for level in self.levels for run in level):
            rows = rows.join(self.spark.table(run).hint("merge"), "key", "left_anti")
        return rows

    def add(self, rows: DataFrame) -> None:
        """Add rows of keys that no run holds, as a new run, and merge full levels."""
        run, level = self._write(rows), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fan:
                return
            run = self._write(self._union(self.levels[level]))
            self._forget(self.levels[level])
            self.levels[level] = []
            level += 1

    def _union(self, runs: list[str]) -> DataFrame:
        rows = self.spark.table(runs[0])
        for run in runs[1:]:
            rows = rows.unionByName(self.spark.table(run))
        return rows

    def _forget(self, runs: list[str]) -> None:
        """Take runs out of the catalog; their files stay in the shared folder."""
        for run in runs:
            self.spark.sql(f"DROP TABLE {run}")

    def close(self) -> DataFrame:
        """All rows, as one table; the runs leave the catalog."""
        runs = [run for level in self.levels for run in level]
        rows = corpus.keep_table(self._union(runs), "seen-keys")
        self._forget(runs)
        self.levels = []
        return rows


def _key(line: Column) -> Column:
    """The line without white space at its ends, A-Z lower-cased."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def shared_lines(docs: DataFrame, length: int = LENGTH, documents: int = DOCUMENTS) -> DataFrame:
    """Lines of at least ``length`` characters that at least so many documents hold: one row for each
    occurrence, with doc, digest (of the text), pos (from 0) and key (the line's hash)."""
    lines = (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("digest"),
                         F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
             .where(F.length(F.btrim("line", F.lit(BLANKS))) >= length)
             .select("doc", "digest", "pos", F.xxhash64(_key(F.col("line"))).alias("key")))
    lines = corpus.keep_table(lines, "line-hashes")
    held = lines.groupBy("key", "doc").agg(F.lit(1).alias("one")).groupBy("key").agg(F.count("*").alias("documents"))
    return corpus.keep_table(lines.join(held.where(F.col("documents") >= documents).select("key"), "key"), "shared-lines")


def last_holders(lines: DataFrame, batches: int, buckets: int) -> DataFrame:
    """The highest doc that holds each key of ``lines``, found batch by batch from the highest down."""
    marks = lines.select(F.percentile_approx("doc", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    edges = sorted(set(marks))
    runs = SortedRuns(lines.sparkSession, buckets)
    for low, high in reversed(list(zip([None, *edges], [*edges, None]))):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("doc") > low)
        if high is not None:
            batch = batch.where(F.col("doc") <= high)
        runs.add(runs.unseen(batch.groupBy("key").agg(F.max("doc").alias("holder"))))
    return runs.close()


def drop_shared_lines(docs: DataFrame, length: int = LENGTH, documents: int = DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Add to each row of ``docs`` (doc_id, text): kept_text, the text without the lines that a later
    document repeats; n_lines, the lines it had; and n_dropped, how many it lost."""
    docs = docs.drop("kept_text", "n_lines", "n_dropped")
    lines = shared_lines(docs, length, documents)
    holders = last_holders(lines, batches, corpus.count_shards(docs))
    lost = (lines.join(holders, "key").where("doc <> holder").groupBy(F.col("doc").alias("_doc"), F.col("digest").alias("_digest"))
            .agg(F.sort_array(F.collect_set("pos")).alias("_lost")))
    rows = docs.join(lost, (F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)) == F.col("_doc"))
                     & (F.xxhash64("text") == F.col("_digest")), "left")

    def without(lines: Column) -> Column:
        """The stretches between lost lines."""
        begins = F.concat(F.array(F.lit(0)), F.transform("_lost", lambda p: p + 1))
        ends = F.concat(F.col("_lost"), F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(begins, ends, lambda a, b: F.slice(lines, a + 1, b - a))), "\n")

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return rows.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.when(F.col("_lost").isNull(), text).otherwise(F.transform(F.array(_lines(F.col("text"))), without)[0]).alias("kept_text"),
        F.size(_lines(F.col("text"))).cast("long").alias("n_lines"), F.coalesce(F.size("_lost"), F.lit(0)).cast("long").alias("n_dropped"))


def clean_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that later documents repeat: how many went, and a digest of the rest."""
    found = drop_shared_lines(corpus.read_documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
