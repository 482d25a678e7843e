"""Scheduled jobs that publish tables: nightly payroll, gateway ingest, work booking, the data
audit, derived messages and the daily replay of every kind of write call.

Jobs write into an output folder they are given (by default a new folder under the cluster's
shared ``spark.checkpoint.dir``), which must not hold an earlier run: nothing is overwritten.
Written tables are read back for later steps, which also cuts long lineages.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.gateway import CALL_FUNCTIONS, checked_calls, distinct_calls
from ..sources.sinks import export_json, write_table
from ..sources.tables import tables
from . import access, inbox, payroll, quality
from .commands import batches, money, staff, tasks

# Tables that the daily replay writes at once beside its next step.
SIDE_WRITES = 3


def payroll_close(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Nightly payroll: drop repeated ledger rows, publish every employee's balance as a table and
    the salary statements as JSON (nulls kept, empty lists as []). Returns the published rows."""
    out_dir = out_dir or scratch_path(spark, "payroll-close")
    t = tables(spark, source)
    balances = write_table(payroll.payroll_balances(spark, t), f"{out_dir}/balances")
    export_json(payroll.salary_statements(spark, t), f"{out_dir}/statements")
    return balances


def export_statements(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Salary statements written as JSON documents; returns the documents as text lines."""
    out_dir = out_dir or scratch_path(spark, "statements-json")
    export_json(payroll.salary_statements(spark, source), out_dir)
    return spark.read.text(out_dir).withColumnRenamed("value", "document")


def ingest_calls(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Checked gateway calls: unparsable ones quarantined with their reason, accepted ones
    written as one command table per function (``out_dir/commands/fn=<name>``)."""
    out_dir = out_dir or scratch_path(spark, "gateway-ingest")
    t = tables(spark, source)
    checked = checked_calls(distinct_calls(t.rpc_calls), t.sessions, t.employees)
    checked = write_table(checked.select("call_id", "ts", "token", "fn", "args", "n_delivered", "actor_id",
                                         "actor_role", "error_code", "a"), f"{out_dir}/checked")
    checked.where(F.col("error_code") == "BAD_ARGS").select("call_id", "ts", "fn", "args", F.col("error_code")
                                                             .alias("reason")) \
        .write.parquet(f"{out_dir}/quarantine")
    (checked.where(F.col("error_code").isNull() & F.col("fn").isin(*CALL_FUNCTIONS))
     .select("call_id", "ts", "actor_id", "actor_role", "fn", "a")
     .write.partitionBy("fn").parquet(f"{out_dir}/commands"))
    return checked.select("call_id", "ts", "fn", "actor_id", "actor_role", "error_code", "n_delivered")


def data_quality_audit_job(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    return quality.run_audit(spark, source, out_dir or scratch_path(spark, "audit"))


def derive_messages(t, outcomes: dict[str, DataFrame]) -> DataFrame:
    """Fan accepted calls out to messages for people and roles.

    batch created -> technologist and admin roles; stage advanced -> admin role; batch
    finished -> admin role and its creator; task created -> assignee; work submitted -> admin
    role; payment -> payee; advance requested -> admin role; advance approved or paid ->
    requester (advance_approved); rejected -> requester (advance_rejected); expense -> admin role.
    """
    msg = inbox.message_rows
    parts = []
    names = t.batches.select(F.col("id").alias("_bid"), F.col("name").alias("_bname"), F.col("created_by").alias("_creator"))
    people = t.employees.select(F.col("id").alias("_eid"), F.col("full_name").alias("_ename"))

    def ok(name):
        return outcomes[name].where(F.col("error_code").isNull()) if name in outcomes else None

    if (o := ok("create_batches")) is not None:
        text = F.concat(F.lit("New batch: "), F.coalesce(F.col("a_name"), F.lit("")))
        parts += [msg(o, "batch_created", text, role=F.lit("technologist"), batch=F.col("call_id"), seq=0),
                  msg(o, "batch_created", text, role=F.lit("admin"), batch=F.col("call_id"), seq=1)]
    if (o := ok("advance_stages")) is not None:
        o = o.where(F.col("new_stage").isNotNull()).join(names, F.col("batch_id") == F.col("_bid"), "left")
        moved = o.where(F.col("new_stage") != "completed")
        done = o.where(F.col("new_stage") == "completed")
        parts.append(msg(moved, "stage_completed", F.concat_ws(" ", F.lit("Batch"), F.col("_bname"),
                                                                 F.lit("moved to"), F.col("new_stage")),
                         role=F.lit("admin"), batch=F.col("batch_id")))
        finished = F.concat_ws(" ", F.lit("Batch"), F.col("_bname"), F.lit("is finished"))
        parts += [msg(done, "batch_completed", finished, role=F.lit("admin"), batch=F.col("batch_id"), seq=0),
                  msg(done.where(F.col("_creator").isNotNull()), "batch_completed", finished,
                      person=F.col("_creator"), batch=F.col("batch_id"), seq=1)]
    if (o := ok("create_tasks")) is not None:
        o = o.join(names, F.col("batch_id") == F.col("_bid"), "left")
        parts.append(msg(o, "task_assigned", F.concat_ws(" ", F.lit("New task:"), F.col("_bname"), F.col("stage"),
                                                          F.col("planned_quantity").cast("string"), F.lit("pcs")),
                         person=F.col("employee_id"), batch=F.col("batch_id"), task=F.col("call_id")))
    if (o := ok("submit_work")) is not None:
        parts.append(tasks.task_completed_messages(outcomes["submit_work"], t))
    if (o := ok("create_payments")) is not None:
        parts.append(msg(o, "payment_created", F.concat_ws(" ", F.lit("Payment:"), F.col("type"),
                                                            F.col("amount").cast("string")),
                         person=F.col("employee_id"), batch=F.col("batch_id")))
    if (o := ok("create_advance_requests")) is not None:
        o = o.join(people, F.col("actor_id") == F.col("_eid"), "left")
        parts.append(msg(o, "advance_requested", F.concat_ws(" ", F.lit("Advance requested by"), F.col("_ename"),
                                                              F.col("amount").cast("string")),
                         role=F.lit("admin"), request=F.col("call_id")))
    if (o := ok("resolve_advance_requests")) is not None:
        yes = o.where(F.col("action").isin("approve", "paid"))
        no = o.where(F.col("action") == "reject")
        parts += [msg(yes, "advance_approved", F.concat(F.lit("Advance approved: "),
                                                         F.coalesce(F.col("request_amount").cast("string"), F.lit(""))),
                      person=F.col("requester_id"), request=F.col("request_id")),
                  msg(no, "advance_rejected", F.lit("Advance rejected"), person=F.col("requester_id"),
                      request=F.col("request_id"))]
    if (o := ok("create_expenses")) is not None:
        parts.append(msg(o, "expense_created", F.concat_ws(" ", F.lit("Expense:"), F.col("category"),
                                                            F.col("amount").cast("string")),
                         role=F.lit("admin"), batch=F.col("batch_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def derive_notifications(spark: SparkSession, source) -> DataFrame:
    """Messages caused by every accepted call in the gateway log, per the routing rules."""
    t = tables(spark, source)
    outcomes = {
        "create_batches": batches.create_batch_outcomes(spark, t),
        "advance_stages": batches.advance_stage_outcomes(spark, t),
        "create_tasks": tasks.create_task_outcomes(spark, t),
        "submit_work": tasks.submit_work_outcomes(spark, t),
        "create_payments": money.create_payment_outcomes(spark, t),
        "create_advance_requests": money.create_advance_request_outcomes(spark, t),
        "resolve_advance_requests": money.resolve_advance_request_outcomes(spark, t),
        "create_expenses": money.create_expense_outcomes(spark, t),
    }
    return derive_messages(t, outcomes)


def _last_day(t) -> str:
    return t.rpc_calls.agg(F.max(F.to_date("ts")).alias("d")).first()["d"].isoformat()


def daily_command_replay(spark: SparkSession, source, day: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Apply one day's calls of every kind to produce the next snapshot of every table.

    Each kind of call is one job against the snapshot the previous job wrote (staff, then
    batches, tasks, stage moves, work, money, reads). Where one kind undoes what another needs, time
    decides: a dismissal or logout refuses only later calls, a cancelled task keeps the work
    submitted before, and the last of a batch's closing and reopening calls sets its status.
    Calls are checked once, after the last change of staff, for all commands that follow. Tables that no
    later step reads are written beside the steps that follow them.
    Returns one row per written table with its row count.
    Defaults to the last day in the log.
    """
    with ThreadPoolExecutor(SIDE_WRITES) as side:
        return _replay_day(spark, source, day, out_dir or scratch_path(spark, "daily-replay"), side)


def _replay_day(spark: SparkSession, source, day: str | None, out_dir: str, side: ThreadPoolExecutor) -> DataFrame:
    t0 = tables(spark, source)
    day = day or _last_day(t0)
    calls = write_table(t0.rpc_calls.where(F.to_date("ts") == F.lit(day).cast("date")), f"{out_dir}/calls")
    t = t0.with_tables(rpc_calls=calls)
    snap = {}

    def step(name: str, df: DataFrame) -> DataFrame:
        snap[name] = write_table(df, f"{out_dir}/{len(snap):02d}-{name}")
        return snap[name]

    def aside(name: str, df: DataFrame) -> None:
        snap[name] = side.submit(write_table, df, f"{out_dir}/{len(snap):02d}-{name}")

    outcomes: dict[str, DataFrame] = {}
    o = step("create_employees", staff.create_employees_outcomes(t))
    emp = t.employees.unionByName(staff.new_employees(o))
    moved = step("set_employee_status", staff.employee_status_outcomes(spark, t.with_tables(employees=emp)))
    ends = step("session_ends", staff.session_ends(t.rpc_calls, t.sessions, moved))
    t = t.with_tables(rpc_calls=step("calls_in_session", staff.calls_in_session(t.rpc_calls, ends)))
    o = step("update_employees", staff.update_employees_outcomes(t.with_tables(employees=emp)))
    emp = step("employees_before_status", staff.employees_after_updates(emp, o))
    t = t.with_tables(employees=emp)
    checked = checked_calls(distinct_calls(t.rpc_calls), t.sessions, t.employees)
    t = t.with_checked_calls(write_table(checked, f"{out_dir}/checked-calls"))
    o = step("set_languages", staff.language_outcomes(spark, t))
    logins = t.login_attempts.where(F.to_date("ts") == F.lit(day).cast("date"))
    logins = step("login_lockouts", access.login_outcomes(logins, emp))
    final = access.employees_after_logins(staff.employees_after_languages(staff.employees_after_status(emp, moved), o), logins)
    final = step("employees", final)
    aside("sessions", staff.sessions_after_status(t.sessions.join(ends, "token", "left_anti"), final))

    outcomes["create_batches"] = step("create_batches", batches.create_batch_outcomes(spark, t))
    bat = t.batches.unionByName(batches.new_batches(outcomes["create_batches"]))
    t = t.with_tables(batches=bat)
    o = step("update_batches", batches.update_batch_outcomes(spark, t))
    closed = step("close_batches", batches.close_batch_outcomes(spark, t))
    reopened = step("reopen_batches", batches.reopen_batch_outcomes(spark, t))
    bat = step("batches", batches.batches_after_status_calls(batches.batches_after_updates(bat, o), closed, reopened))
    t = t.with_tables(batches=bat)

    outcomes["create_tasks"] = step("create_tasks", tasks.create_task_outcomes(spark, t))
    tk = t.tasks.unionByName(tasks.new_tasks(outcomes["create_tasks"]))
    o = step("update_tasks", tasks.update_task_outcomes(spark, t.with_tables(tasks=tk)))
    tk = tasks.tasks_after_updates(tk, o)
    tk = step("tasks_before_work", tk)
    t = t.with_tables(tasks=tk)
    cancels = step("cancel_tasks", tasks.cancel_task_outcomes(spark, t))

    outcomes["advance_stages"] = step("advance_stages", batches.advance_stage_outcomes(
        spark, t.with_tables(tasks=tasks.tasks_after_cancel(tk, cancels))))
    t = t.with_tables(batches=step("batches_after_stages",
                                   batches.batches_after_stages(t.batches, outcomes["advance_stages"])))
    outcomes["submit_work"] = step("submit_work", tasks.submit_work_outcomes_around(spark, t, cancels))
    ledger = t.work_records.unionByName(tasks.booked_work(outcomes["submit_work"], t.tasks))
    worked = tasks.merge_task_snapshot(t.tasks, outcomes["submit_work"])
    t = t.with_tables(tasks=step("tasks", tasks.tasks_after_cancel(worked, cancels)))
    aside("work_records", ledger)

    outcomes["create_payments"] = step("create_payments", money.create_payment_outcomes(spark, t))
    outcomes["create_advance_requests"] = step("create_advance_requests", money.create_advance_request_outcomes(spark, t))
    reqs = t.advance_requests.unionByName(money.new_advance_requests(outcomes["create_advance_requests"]))
    outcomes["resolve_advance_requests"] = step(
        "resolve_advance_requests", money.resolve_advance_request_outcomes(spark, t.with_tables(advance_requests=reqs)))
    pays = (t.payments.unionByName(money.new_payments(outcomes["create_payments"]))
            .unionByName(money.advance_payouts(outcomes["resolve_advance_requests"])))
    outcomes["create_expenses"] = step("create_expenses", money.create_expense_outcomes(spark, t))
    aside("payments", pays)
    aside("advance_requests", money.requests_after_resolution(reqs, outcomes["resolve_advance_requests"]))
    aside("expenses", t.expenses.unionByName(money.new_expenses(outcomes["create_expenses"])))

    marks = step("mark_read", inbox.first_marks(t.notifications, inbox.mark_calls(t)))
    notes = inbox.notifications_after_marks(t.notifications, marks).unionByName(derive_messages(t, outcomes))
    step("notifications", notes)
    written = [x if isinstance(x, DataFrame) else x.result() for x in snap.values()]
    rows = [table.select(F.lit(name).alias("table"), F.lit(i).alias("step")) for i, (name, table) in enumerate(zip(snap, written))]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.groupBy("step", "table").agg(F.count(F.lit(1)).alias("rows"))
