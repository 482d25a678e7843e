"""Batch histories and decisions on advance requests, against sequential replays, and merges into stored tables."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from stitchwork.plans import history
from stitchwork.plans.commands import batches
from stitchwork.sources.stored import StoredTable
from stitchwork.sources.tables import Tables

STAGES = ["cutting", "sewing", "ironing", "packing", "completed"]


def whole(value):
    return None if value is None else int(value)


def test_merge_rewrites_only_parts_with_changes(spark, tmp_out):
    schema = "id long, month string, amount int"
    rows = lambda *x: spark.createDataFrame(list(x), schema)
    table = StoredTable(spark, f"{tmp_out}/table", rows((1, "a", 1)).schema, F.col("month"))
    contents = lambda: sorted(map(tuple, table.read().collect()), key=str)
    table.create(rows((1, "2025-01", 1), (2, "2025-01", 2), (3, "2025-02", 3), (4, None, 4)))
    before = table.folders()
    assert table.merge(rows((2, "2025-01", 20), (5, "2025-03", 5)), "id") == {"2025-01", "2025-03"}
    after = table.folders()
    assert {p for p in after if after[p] != before.get(p)} == {"2025-01", "2025-03"}
    want = [(1, "2025-01", 1), (2, "2025-01", 20), (3, "2025-02", 3), (4, None, 4), (5, "2025-03", 5)]
    assert contents() == want
    table.merge(rows((2, "2025-01", 20), (5, "2025-03", 5)), "id")
    assert contents() == want
    # A row that moves to another part leaves the old one, which is then empty.
    table.merge(rows((3, "2025-03", 3)), "id")
    assert contents() == [want[0], want[1], (3, "2025-03", 3), want[3], want[4]] and "2025-02" not in table.folders()
    assert table.merge(rows(), "id") == set()


def test_broken_merge_leaves_the_snapshot(spark, tmp_out, monkeypatch):
    table = StoredTable(spark, f"{tmp_out}/table", spark.range(1).schema, F.lit("all"))
    table.create(spark.range(0))
    assert table.read().count() == 0
    table.merge(spark.range(3), "id")

    def stop(*_):
        raise RuntimeError("made-up failure")
    monkeypatch.setattr(table, "_commit", stop)
    with pytest.raises(RuntimeError):
        table.merge(spark.range(9), "id")
    monkeypatch.undo()
    assert table.read().count() == 3 and len(os.listdir(f"{tmp_out}/table")) > 3
    table.merge(spark.range(9), "id")
    assert table.read().count() == 9


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_merged_batches_hold_all_edits(spark, request, which):
    path = request.getfixturevalue(which)
    t = Tables(spark, path)
    found = {r.id: r for r in batches.merge_batch_edits(spark, path).collect()}
    old = {r.id: r for r in t.batches.collect()}
    edits = {r.batch_id: r for r in batches.update_batch_outcomes(spark, t).where("error_code is null").orderBy("ts", "call_id").collect()}
    created = {r.call_id: r for r in batches.create_batch_outcomes(spark, t).where("error_code is null").collect()}
    assert found.keys() == old.keys() | created.keys() and edits and created
    for i, row in found.items():
        if i in created:
            assert (row.name, row.created_at, row.current_stage, row.fabric_cost) == (created[i].a_name, created[i].ts, "cutting", created[i].fabric_cost)
        elif i in edits:
            assert (row.name, row.updated_at, row.usd_rate, row.notes) == (edits[i].a_name, edits[i].ts, edits[i].usd_rate, edits[i].a_notes)
            assert (row.status, row.created_at, row.archived_at) == (old[i].status, old[i].created_at, old[i].archived_at)
        else:
            assert row == old[i]
