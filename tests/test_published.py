"""What jobs write, and how odd values fare. Tables, calls and amounts are made up for the test."""

import json
import random

import pytest
from pyspark.sql import functions as F

from stitchwork.operators.asof import next_event
from stitchwork.plans.commands import batches, staff, tasks
from stitchwork.plans.jobs import ingest_calls
from stitchwork.sources.tables import Tables, load_tables


def _calls(spark, t, fn, args):
    """Calls of one function, all sent by one admin just after they signed in."""
    admin = t.employees.where("role = 'admin' and status = 'active'").first()
    session = t.sessions.limit(1).withColumn("employee_id", F.lit(admin.id)).withColumn("token", F.lit(77).cast("long")).withColumn(
        "expires_at", F.lit("2099-01-01").cast("timestamp"))
    rows = [(-1 - i, 77, fn, json.dumps(a)) for i, a in enumerate(args)]
    calls = spark.createDataFrame(rows, "call_id long, token long, fn string, args string").withColumn(
        "ts", F.lit("2025-06-01").cast("timestamp"))
    return t.with_tables(sessions=session, rpc_calls=calls)


def test_too_large_batch_number_is_refused_alone(spark, sf001, tmp_out):
    t = _calls(spark, Tables(spark, sf001), "create_batch", [{"name": "a", "usd_rate": 10**12}, {"name": "b", "usd_rate": 90}])
    got = {r.call_id: r.error_code for r in batches.create_batches(spark, t, f"{tmp_out}/run").collect()}
    assert got == {-1: "CONSTRAINT", -2: None}


def test_booked_work_keeps_its_note_and_is_added_once(spark, sf001, tmp_out):
    t = Tables(spark, sf001)
    task = t.tasks.where("status = 'pending' and planned_quantity > completed_quantity").first()
    t = _calls(spark, t, "submit_work", [{"task_id": task.id, "quantity": 1, "note": "second shift"}])
    tasks.submit_work(spark, t, f"{tmp_out}/run")
    added = spark.read.parquet(f"{tmp_out}/run/work_records_added")
    assert [(r.id, r.note, r.employee_id) for r in added.collect()] == [(-1, "second shift", task.employee_id)]
    after = spark.read.parquet(f"{tmp_out}/run/tasks").where(F.col("id") == task.id).first()
    assert after.completed_quantity == task.completed_quantity + 1
    again = t.with_tables(work_records=t.work_records.unionByName(added))
    tasks.submit_work(spark, again, f"{tmp_out}/again")
    assert spark.read.parquet(f"{tmp_out}/again/work_records_added").isEmpty()


@pytest.mark.parametrize("job,folder", [
    
    (batches.update_batches, "batches"), (batches.close_batches, "batches"),
    (batches.reopen_batches, "batches"), (batches.advance_stages, "batches"), (tasks.create_tasks, "tasks_added"),
    (tasks.update_tasks, "tasks"), (tasks.cancel_tasks, "tasks"), (staff.create_employees, "employees_added"),
    (staff.update_employees, "employees"), (staff.set_employee_status, "employees"), (staff.set_languages, "employees"),
    ])
def test_job_writes_its_table(spark, sf001, tmp_out, job, folder):
    outcomes = job(spark, sf001, f"{tmp_out}/run")
    written = spark.read.parquet(f"{tmp_out}/run/{folder}")
    table = Tables(spark, sf001)[folder.removesuffix("_added")]
    assert written.columns == table.columns
    accepted = outcomes.where("error_code is null").count() if "error_code" in outcomes.columns else None
    assert written.count() == (accepted if folder.endswith("_added") else table.count())


def test_gateway_ingest_writes_commands(spark, sf001, tmp_out):
    got = ingest_calls(spark, sf001, f"{tmp_out}/run")
    assert spark.read.parquet(f"{tmp_out}/run/commands").count() == got.where("error_code is null").count()


def test_next_event_equals_a_forward_search(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("ab"), rnd.randrange(60), i, rnd.random() < 0.05) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, t int, uid int, hit boolean")
    got = next_event(df, ["k"], ["t", "uid"], F.floor(F.col("t") / 7), F.when(F.col("hit"), F.col("uid")), "m")
    want = {}
    for k in "ab":
        seen = None
        for _, t, uid, hit in sorted((r for r in rows if r[0] == k), key=lambda r: r[1:3], reverse=True):
            seen = uid if hit else seen
            want[uid] = seen
    assert {r.uid: r.m for r in got.collect()} == want


def test_load_tables_reads_values(spark, sf001, tmp_out):
    got = {r.table: r for r in load_tables(spark, sf001).collect()}
    assert len(got) == 9 and got["batches"].filled["id"] == got["batches"].rows > got["batches"].filled["completed_at"]
