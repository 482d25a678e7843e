import json

import pytest
from stitchwork.plans.commands import batches, tasks
from stitchwork.sources.tables import Tables


def _args(text):
    try:
        a = json.loads(text)
    except ValueError:
        return None
    return a if isinstance(a, dict) else None


def _num(v):
    if v is None:
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return "bad"


def test_over_plan_submission_uses_no_capacity(spark):
    # Made-up session, employee, task and calls for the test: plan 100, submissions 60, 50, 40, 1.
    emp = spark.createDataFrame([(1, "cutter", "active")], "id bigint, role string, status string")
    ses = spark.createDataFrame([(7, 1, "2030-01-01 00:00:00")], "token bigint, employee_id bigint, expires_at string") \
        .selectExpr("token", "employee_id", "cast(expires_at as timestamp) expires_at")
    tk = spark.createDataFrame([(5, 1, 100, 0, "pending", "2.50")],
                               "id bigint, employee_id bigint, planned_quantity int, completed_quantity int, "
                               "status string, rate_per_unit string") \
        .selectExpr("*", "cast(rate_per_unit as decimal(14,2)) rate").drop("rate_per_unit") \
        .withColumnRenamed("rate", "rate_per_unit")
    rows = [(i, f"2025-01-0{i} 10:00:00", 7, "submit_work", json.dumps({"task_id": 5, "quantity": q}))
            for i, q in enumerate([60, 50, 40, 1], start=1)]
    calls = spark.createDataFrame(rows, "call_id bigint, ts string, token bigint, fn string, args string") \
        .selectExpr("call_id", "cast(ts as timestamp) ts", "token", "fn", "args")
    t = Tables(spark, None, {"employees": emp, "sessions": ses, "tasks": tk, "rpc_calls": calls})
    got = {r.call_id: (r.error_code, r.done_after) for r in tasks.submit_work_outcomes(spark, t).collect()}
    assert got == {1: (None, 60), 2: ("QTY_OVER_PLAN", None), 3: (None, 100), 4: ("QTY_OVER_PLAN", None)}
