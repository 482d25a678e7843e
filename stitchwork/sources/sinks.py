"""Writers: JSON documents and table snapshots, always into folders the job names itself."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON documents (one per line), keeping null fields; empty lists stay [].

    Files are compressed: a document is one line, which a reader takes whole, and a long history makes a long one.
    """
    df.write.option("ignoreNullFields", "false").option("compression", "gzip").json(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a folder that does not exist yet and return it read back, which also cuts the lineage for later steps."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
