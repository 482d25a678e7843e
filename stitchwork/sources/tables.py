"""Typed, lazy scans of the factory tables.

Every table is read with its declared schema (no inference). A column missing from the stored
files is filled with its declared default; columns that exist keep their values, nulls included.
Nothing is read until a query needs it, and Catalyst prunes the columns each query does not use.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schema import DEFAULTS, FACTORY_TABLES, SCHEMAS


def table_path(path: str, name: str) -> str:
    return os.path.join(path, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table from ``path`` with its declared schema, defaulting absent columns."""
    schema = SCHEMAS[name]
    location = table_path(path, name)
    stored = set(spark.read.parquet(location).schema.fieldNames())
    df = spark.read.schema(schema).parquet(location)
    defaults = {c: F.expr(expr).cast(schema[c].dataType)
                for c, expr in DEFAULTS.get(name, {}).items() if c not in stored}
    if defaults:
        df = df.withColumns(defaults)
    return df


class Tables:
    """The factory tables under one folder, loaded on first use.

    ``Tables(spark, path).batches`` is a DataFrame; tables may also be replaced with derived
    DataFrames (``with_tables``) so that jobs can run against a changed snapshot.
    """

    def __init__(self, spark: SparkSession, path: str | None, overrides: dict | None = None, checked_calls: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self._frames: dict[str, DataFrame] = dict(overrides or {})
        self.checked_calls = checked_calls

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self.path is None:
                raise AttributeError(f"table {name} is not available")
            self._frames[name] = read_table(self.spark, self.path, name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        outdated = not frames.keys().isdisjoint(("rpc_calls", "sessions", "employees"))
        return Tables(self.spark, self.path, merged, None if outdated else self.checked_calls)

    def with_checked_calls(self, calls: DataFrame) -> "Tables":
        """The same tables with the gateway's calls checked, so that commands need not check them again.
        Replacing a table that the checks read drops them."""
        return Tables(self.spark, self.path, self._frames, calls)


def tables(spark: SparkSession, source) -> Tables:
    """Accept a folder path or an existing ``Tables`` bundle."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, source)


def load_tables(spark: SparkSession, source) -> DataFrame:
    """One row per factory table: its rows, and how many of them hold a value in each column.

    Every column is read in its declared type, so a column stored in another type fails here, and
    an absent one shows its default.
    """
    t = tables(spark, source)
    parts = [t[name].agg(F.count(F.lit(1)).alias("rows"), F.create_map(*[
        x for c in SCHEMAS[name].fieldNames() for x in (F.lit(c), F.count(c))]).alias("filled")).select(F.lit(name).alias("table"), "rows", "filled")
        for name in FACTORY_TABLES]
    return reduce(DataFrame.unionByName, parts)


def read_stream(spark: SparkSession, location: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table read as a stream with its declared schema. ``location`` is the table's folder, or
    a single Parquet file, which is watched through its parent folder with a name filter."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(location):
        return reader.option("pathGlobFilter", os.path.basename(location)).parquet(os.path.dirname(location))
    return reader.parquet(location)
