import datetime as dt
import glob
import json

from pyspark.sql import functions as F

from stitchwork.plans.commands import tasks
from stitchwork.plans.jobs import daily_command_replay
from stitchwork.sources.gateway import checked_calls
from stitchwork.sources.schema import SCHEMAS
from stitchwork.sources.tables import Tables

DAY = dt.datetime(2025, 6, 2)


def test_a_days_calls_count_until_something_later_undoes_them(spark, sf001, tmp_out):
    t = Tables(spark, sf001)
    staff = t.employees.where("status = 'active'")
    admin = staff.where("role = 'admin'").first()["id"]
    open_tasks = t.tasks.where("status <> 'cancelled' and planned_quantity > completed_quantity + 2")
    task = open_tasks.join(staff.where("role not in ('admin', 'technologist')").select(F.col("id").alias("employee_id")), "employee_id").first()
    batch, worker = task["batch_id"], task["employee_id"]
    # Sessions and calls are made up for this test.
    open_until = DAY + dt.timedelta(days=30)
    tokens = {"admin": 1, "worker": 2}
    sessions = [{"token": tokens["admin"], "employee_id": admin}, {"token": tokens["worker"], "employee_id": worker}]
    sessions = [{**s, "created_at": DAY, "expires_at": open_until} for s in sessions]
    work = {"task_id": task["id"], "quantity": 1}
    calls = [
        (9, "worker", "submit_work", work), (10, "admin", "cancel_task", {"id": task["id"]}), (11, "worker", "submit_work", work),
        (12, "admin", "reopen_batch", {"id": batch, "stage": "sewing"}), (13, "admin", "archive_batch", {"id": batch}),
        (18, "admin", "dismiss_employee", {"id": worker}), (19, "worker", "submit_work", work), (20, "admin", "logout", {})]
    calls = [{"call_id": hour, "ts": DAY + dt.timedelta(hours=hour), "token": tokens[who], "fn": fn, "args": json.dumps(args)}
             for hour, who, fn, args in calls]
    rows = lambda name, made: spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in made], SCHEMAS[name])
    t = t.with_tables(sessions=rows("sessions", sessions), rpc_calls=rows("rpc_calls", calls))

    daily_command_replay(spark, t, day=DAY.date().isoformat(), out_dir=f"{tmp_out}/replay")
    read = lambda name: spark.read.parquet(*glob.glob(f"{tmp_out}/replay/[0-9][0-9]-{name}"))

    errors = {r["call_id"]: r["error_code"] for r in read("submit_work").collect()}
    assert errors == {9: None, 11: "TASK_CANCELLED", 19: "AUTH_INVALID"}
    assert [r["id"] for r in read("work_records").join(t.work_records, "id", "left_anti").collect()] == [9]
    after = read("tasks").where(F.col("id") == task["id"]).first()
    assert (after["status"], after["completed_quantity"]) == ("cancelled", task["completed_quantity"] + 1)
    assert read("batches_after_stages").where(F.col("id") == batch).first()["status"] == "archived"
    assert read("employees").where(F.col("id") == worker).first()["status"] == "dismissed"
    assert read("sessions").count() == 0
