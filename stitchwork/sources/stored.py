"""A stored table that takes changes without being rewritten.

The rows lie in parts, each a folder of Parquet files that is never changed once written. A snapshot is a
list of one folder for each part; all snapshots' lists are appended to one small table. Merging changes
writes new folders for the parts that hold changed or new rows, then appends the list of the next
snapshot, which shares all other folders with the last one. The append is a single file that appears
whole or not at all, so a merge that breaks off leaves the last snapshot in force, and can be repeated.

One merge runs at a time. Folders that no snapshot names any more are left for the owner to remove.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LIST = "snapshot int, part string, folder string"


class StoredTable:
    """A table under ``root``. ``part`` gives a row's part, such as the month it was created in; the fewer
    parts changes fall into, the less is rewritten. Parts are named by letters, digits and hyphens."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, part: Column):
        self.spark, self.root, self.schema = spark, root, schema
        self.part = F.coalesce(part.cast("string"), F.lit("none"))

    def _snapshots(self) -> DataFrame:
        return self.spark.read.schema(_LIST).parquet(os.path.join(self.root, "snapshots"))

    def folders(self) -> dict[str, str]:
        """The current snapshot's folder for each part."""
        lists = self._snapshots()
        last = lists.agg(F.max("snapshot").alias("snapshot"))
        return {r["part"]: r["folder"] for r in lists.join(last, "snapshot").collect() if r["part"] is not None}

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows by part into new folders."""
        home = f"rows-{uuid.uuid4().hex[:12]}"
        path = os.path.join(self.root, home)
        rows = rows.select(self.schema.names).withColumn("_part", self.part)
        # Large parts are split into several files, so no task writes a whole one.
        rows.repartition("_part", F.pmod(F.hash(rows.columns[0]), F.lit(8))).write.partitionBy("_part").parquet(path)
        parts = self.spark.read.schema(rows.schema).parquet(path).select("_part").distinct()
        return {r[0]: f"{home}/_part={r[0]}" for r in parts.collect()}

    def _commit(self, snapshot: int, folders: dict[str, str]) -> None:
        # The row without a part marks the snapshot of an empty table.
        rows = self.spark.createDataFrame([(snapshot, None, None), *[(snapshot, *x) for x in folders.items()]], _LIST)
        rows.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "snapshots"))

    def create(self, rows: DataFrame) -> None:
        """Store the first snapshot."""
        self._commit(1, self._write(rows))

    def read(self, parts: set[str] | None = None) -> DataFrame:
        """The current snapshot, or some of its parts."""
        folders = [os.path.join(self.root, f) for p, f in self.folders().items() if parts is None or p in parts]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def merge(self, changes: DataFrame, key: str) -> set[str]:
        """Replace rows whose key ``changes`` holds, and add its other rows. Returns the parts written.

        ``changes`` has the table's columns, and each key once. Only keys are read from parts without
        changes. A row may move to another part.
        """
        part = self.part.alias("part")
        old = self.read().select(key, part).join(changes.select(key), key, "left_semi").select("part")
        touched = {r["part"] for r in old.union(changes.select(part)).distinct().collect()}
        if touched:
            folders = self.folders()
            rest = self.read(touched).join(changes.select(key), key, "left_anti")
            written = self._write(changes.select(self.schema.names).unionByName(rest))
            kept = {p: f for p, f in folders.items() if p not in touched}
            self._commit(self._snapshots().agg(F.max("snapshot")).first()[0] + 1, kept | written)
        return touched
