"""The work ledger: append-only, so a repeated delivery of one id is a copy and counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_ledger(work_records: DataFrame) -> DataFrame:
    """One row per ledger id.

    Copies are identical, so any row of an id represents it. The dedup is an aggregate on
    ``id`` with map-side combine; column pruning keeps only the columns the caller uses.
    """
    return work_records.dropDuplicates(["id"])


def distinct_calls(rpc_calls: DataFrame) -> DataFrame:
    """One row per gateway call id; repeated deliveries are identical copies."""
    return rpc_calls.dropDuplicates(["call_id"])
