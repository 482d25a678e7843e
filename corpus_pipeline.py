"""Cleaning a corpus for training: each stage reads what the one before it kept.

``run(spark, folder)`` applies all stages to the folder's documents. Every stage's result is written
to the shared folder and read back, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchwork.llm import bpe, contamination, corpus, secrets, set_join, weak_labels


def reject_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    marks = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    badness = corpus.spare_name(docs, "badness")
    return weak_labels.judge_documents(docs, marks, into=badness).where(F.col(badness) < 0.5).drop(badness)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id. Rows that repeat an
    id count as one document."""
    repeated = set_join.near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(corpus.keep_table(repeated, "repeated-documents"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    items = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
    leaked = corpus.spare_name(docs, "leaked")
    return contamination.find_items(docs, items, into=leaked).where(F.size(leaked) == 0).drop(leaked)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with live-looking secrets replaced by a mark."""
    spans = corpus.spare_name(docs, "secrets")
    found = secrets.find_secrets(docs, docs.columns, into=spans)
    clean = secrets.redact(F.col("text"), F.col(spans))
    return found.withColumn("text", clean).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS), "rb") as file:
        ranks = file.read()
    return bpe.encode_documents(docs.select("doc_id", "source", "text"), ranks).select("doc_id", "source", "token_ids")


STAGES = [
    ("quality classifier", reject_bad_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = corpus.read_documents(spark, folder)
    for name, stage in STAGES:
        docs = corpus.keep_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
