"""Reports that nest lists in rows, and what the payroll run writes, against plainer results."""

import json

import pytest
from pyspark.sql import functions as F

from stitchwork.plans import payroll, production, reference_sql, reports
from stitchwork.sources.sinks import export_json
from stitchwork.sources.tables import Tables

from .helpers import _norm, assert_matches_sql, duck


@pytest.fixture(params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_dashboard_holds_its_parts(spark, folder):
    con = duck(folder)

    def part(name, order="1", skip=("pos", "role_pos")):
        found = con.execute(f"SELECT * FROM ({reference_sql(name)}) ORDER BY {order}")
        keep = [i for i, d in enumerate(found.description) if d[0] not in skip]
        return tuple(tuple(_norm(row[i]) for i in keep) for row in found.fetchall())

    got, = reports.dashboard(spark, folder).collect()
    assert ((got.total_batches, got.active_batches, got.completed_batches),) == part("batch_counts")
    assert got.by_stage == dict(part("batches_by_stage"))
    assert (tuple(map(_norm, (got.total_expenses, got.total_accrued, got.total_balance))),) == part("money_totals")
    for name in ("recent_batches", "recent_work", "recent_advances"):
        assert _norm(got[name]) == part(name, "pos")
    assert _norm(got.employees_summary) == part("staff_by_role", "role_pos")


def test_newest_work_behind_many_copies(spark, sf001):
    t = Tables(spark, sf001)
    rows = t.work_records.dropDuplicates(["id"]).orderBy(F.desc("created_at"), "id").limit(8)
    want = [r.id for r in rows.limit(5).collect()]
    copied = rows.unionByName(rows.limit(2).crossJoin(spark.range(9).select()))
    got = reports.recent_work(spark, t.with_tables(work_records=copied)).orderBy("pos").collect()
    assert [r.id for r in got] == want
    few = reports.recent_work(spark, t.with_tables(work_records=copied.where(F.col("id").isin(want[:2])))).orderBy("pos").collect()
    assert [r.id for r in few] == want[:2]
    assert not reports.recent_work(spark, t.with_tables(work_records=rows.limit(0))).count()


def test_tasks_by_stage(spark, folder):
    got = production.tasks_by_stage(spark, folder).select("batch_id", "stage", "stage_pos", F.posexplode("tasks"))
    assert_matches_sql(got.select("batch_id", "stage", "stage_pos", "pos", "col.*"), folder, f"""
        SELECT batch_id, stage, stage_pos, pos, unnest(task)
        FROM (SELECT *, unnest(tasks) AS task, generate_subscripts(tasks, 1) - 1 AS pos FROM ({reference_sql("tasks_by_stage")}))""")


def test_batch_cards_show_what_each_viewer_may_see(spark, sf001):
    t = Tables(spark, sf001)
    tasks, batches = t.tasks.collect(), {r.id: r for r in t.batches.collect()}
    booked = {(r.batch_id, r.id) for r in t.work_records.collect()}
    cards = production.batch_cards(spark, sf001).collect()
    live = {i for i, b in batches.items() if b.status not in ("archived", "cancelled")}
    for role in ("admin", "technologist"):
        assert sorted(c.batch_id for c in cards if c.viewer_id is None and c.viewer_role == role) == sorted(live)
    visible = {(r.employee_id, r.batch_id) for r in production.visible_batches(spark, sf001).collect()}
    assert {(c.viewer_id, c.batch_id) for c in cards if c.viewer_id is not None} == visible
    for c in cards:
        every = c.viewer_id is None or batches[c.batch_id].created_by == c.viewer_id
        seen = [x for x in tasks if x.batch_id == c.batch_id and (every or x.employee_id == c.viewer_id)]
        assert [x.id for x in c.tasks] == [x.id for x in sorted(seen, key=lambda x: (x.created_at, x.id))]
        admin = c.viewer_id is None and c.viewer_role == "admin"
        assert (c.money is not None, c.cost is not None) == (admin, admin)
        assert {x.id for x in c.work_history} == ({i for b, i in booked if b == c.batch_id} if admin else set())


def test_whole_task_lists_are_not_sent_to_each_viewer(spark, sf001, capsys):
    production.batch_cards(spark, sf001).explain("formatted")
    steps = capsys.readouterr().out.split("\n\n")
    by_viewer = [x for x in steps if "Exchange\n" in x and "viewer_id" in x.split("Arguments:")[-1]]
    assert not [x for x in by_viewer if "_t#" in x.split("Arguments:")[0]]


def test_exported_documents_are_compressed(spark, tmp_out):
    export_json(spark.sql("SELECT 1 AS id, cast(null AS string) AS note, array() AS work"), f"{tmp_out}/told")
    assert all(f.endswith(".json.gz") for f in spark.read.text(f"{tmp_out}/told").inputFiles())
    assert [r.value for r in spark.read.text(f"{tmp_out}/told").collect()] == ['{"id":1,"note":null,"work":[]}']
