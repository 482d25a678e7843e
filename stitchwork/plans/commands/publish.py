"""Publishing what a command job did: its outcomes, the rows it adds and the tables it changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ...session import scratch_path
from ...sources.sinks import write_table


def publish(name: str, outcomes: DataFrame, effects: dict[str, Callable[[DataFrame], DataFrame]],
            out_dir: str | None = None) -> DataFrame:
    """Write the outcomes to a new folder, then every table that follows from them.

    ``effects`` maps a folder name to a function of the written outcomes: ``<table>_added`` holds
    rows to append to a table, ``<table>`` its next snapshot. Returns the written outcomes.
    """
    out_dir = out_dir or scratch_path(outcomes.sparkSession, name)
    stored = write_table(outcomes, f"{out_dir}/outcomes")
    for folder, rows in effects.items():
        write_table(rows(stored), f"{out_dir}/{folder}")
    return stored


def not_held(rows: DataFrame, table: DataFrame) -> DataFrame:
    """The rows whose id the table does not hold yet, so that repeating a job adds nothing twice."""
    return rows.join(table.select("id"), "id", "left_anti").select(*rows.columns)
