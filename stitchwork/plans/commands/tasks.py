"""Task commands: create, update and cancel tasks, and book work against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ...functions.domains import MANAGER_ROLES, TASK_STAGES
from ...operators.fold import ordered_fold
from ...session import scratch_path
from ...sources.gateway import arg, arg_long, arg_number, arg_whole, command_calls
from ...sources.sinks import write_table
from ...sources.tables import tables
from . import first_error, when_accepted
from .publish import not_held, publish


def create_task_outcomes(spark: SparkSession, source) -> DataFrame:
    """Validate create_task calls; accepted ones become pending tasks (id = call_id).

    The batch's status and stage and the assignee's role and status are not checked.
    """
    t = tables(spark, source)
    c = command_calls(t, ["create_task"])
    planned, planned_bad = arg_whole("planned_quantity")
    rate = arg_number("rate")
    c = c.select("*", arg_long("batch_id").alias("batch_id"), arg_long("employee_id").alias("employee_id"),
                 arg("stage").alias("stage"), planned.alias("planned_quantity"), planned_bad.alias("_pbad"),
                 rate.alias("_rate"), F.round(rate, 2).try_cast("decimal(14,2)").alias("rate_per_unit"))
    b = t.batches.select(F.col("id").alias("_bid"))
    e = t.employees.select(F.col("id").alias("_eid"))
    c = c.join(b, c["batch_id"] == b["_bid"], "left").join(e, c["employee_id"] == e["_eid"], "left")
    err = first_error(
        (F.col("batch_id").isNull(), "BATCH_REQUIRED"),
        (F.col("employee_id").isNull(), "EMPLOYEE_REQUIRED"),
        (F.col("planned_quantity").isNull() & ~F.col("_pbad") | (F.col("planned_quantity") <= 0), "QTY_INVALID"),
        (F.col("_rate").isNull() | (F.col("_rate") < 0), "RATE_INVALID"),
        (F.col("_bid").isNull(), "NOT_FOUND"),
        (F.col("_pbad") | ~F.col("stage").isin(*TASK_STAGES) | F.col("stage").isNull() | F.col("_eid").isNull()
         | F.col("rate_per_unit").isNull(),
         "CONSTRAINT"),
    )
    return c.select("call_id", "ts", "actor_id", "batch_id", "employee_id", "stage", "planned_quantity",
                    "rate_per_unit", err.alias("error_code"), F.col("a")["size"].alias("size"),
                    F.col("a")["notes"].alias("notes"))


def new_tasks(outcomes: DataFrame) -> DataFrame:
    """Accepted create_task outcomes as task rows."""
    ok = outcomes.where(F.col("error_code").isNull())
    return ok.select(
        F.col("call_id").alias("id"), "batch_id", "employee_id", F.col("actor_id").alias("assigned_by"), "stage",
        "planned_quantity", F.lit(0).alias("completed_quantity"), "rate_per_unit", "size",
        F.lit("pending").alias("status"), "notes", F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
        F.lit(None).cast("timestamp").alias("completed_at"))


def update_task_outcomes(spark: SparkSession, source) -> DataFrame:
    """Validate update_task calls in order; status is re-derived from the stored quantities."""
    t = tables(spark, source)
    c = command_calls(t, ["update_task"])
    planned, planned_bad = arg_whole("planned_quantity")
    rate = arg_number("rate")
    c = c.select("*", arg_long("id").alias("task_id"), planned.alias("_plan"), planned_bad.alias("_pbad"),
                 rate.alias("_rate"), F.round(rate, 2).try_cast("decimal(14,2)").alias("_stored_rate"))
    tk = t.tasks.select(F.col("id").alias("_tid"), F.col("completed_quantity").alias("_done"),
                        F.col("status").alias("_st"))
    c = c.join(tk, c["task_id"] == tk["_tid"], "left")
    err = first_error(
        (F.col("_tid").isNull(), "NOT_FOUND"),
        (F.col("_plan") < F.col("_done"), "PLAN_BELOW_DONE"),
        (F.col("_rate") < 0, "RATE_INVALID"),
        (F.col("_plan").isNull() | F.col("_stored_rate").isNull() | (F.col("_plan") <= 0), "CONSTRAINT"),
    )
    c = c.withColumn("error", err)
    status = (F.when(F.col("_st") == "cancelled", "cancelled").when(F.col("_done") >= F.col("_plan"), "completed")
              .when(F.col("_done") > 0, "in_progress").otherwise("pending"))
    return c.select("call_id", "ts", "actor_id", "task_id", F.col("error").alias("error_code"),
                    when_accepted(F.col("_plan")).alias("planned_quantity"),
                    when_accepted(F.col("_stored_rate")).alias("rate_per_unit"),
                    when_accepted(status).alias("status_after"),
                    when_accepted(F.col("a")["size"]).alias("size"), when_accepted(F.col("a")["notes"]).alias("notes"))


def cancel_task_outcomes(spark: SparkSession, source) -> DataFrame:
    """Validate cancel_task calls; accepted ones cancel the task whatever its status."""
    t = tables(spark, source)
    c = command_calls(t, ["cancel_task"]).withColumn("task_id", arg_long("id"))
    tk = t.tasks.select(F.col("id").alias("_tid"))
    c = c.join(tk, c["task_id"] == tk["_tid"], "left")
    return c.select("call_id", "ts", "actor_id", "task_id",
                    first_error((F.col("_tid").isNull(), "NOT_FOUND")).alias("error_code"))


_WORK_OUT = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("over_plan", T.BooleanType()),
    T.StructField("done_after", T.IntegerType()),
])


def _work_start(row):
    return int(row.done0)


def _work_step(done, row):
    q = int(row.quantity)
    if done + q > row.plan:
        return done, (row.call_id, True, None)
    done += q
    return done, (row.call_id, False, done)


def submit_work_outcomes(spark: SparkSession, source) -> DataFrame:
    """Decide submit_work calls per task in (ts, call_id) order.

    An over-plan submission is rejected whole and uses no capacity: with plan 100, calls of 60,
    50, 40 give accept, QTY_OVER_PLAN, accept. Only calls that pass every other check reach the
    per-task fold; the running count starts at the task's stored ``completed_quantity``.
    """
    t = tables(spark, source)
    c = command_calls(t, ["submit_work"])
    qty, qty_bad = arg_whole("quantity")
    c = c.select("call_id", "ts", "actor_id", "actor_role", "error_code", arg_long("task_id").alias("task_id"),
                 qty.alias("quantity"), qty_bad.alias("_qbad"), F.col("a")["note"].alias("note"))
    tk = t.tasks.select(F.col("id").alias("_tid"), F.col("employee_id").alias("_temp"),
                        F.col("planned_quantity").alias("_plan"), F.col("completed_quantity").alias("_done0"),
                        F.col("status").alias("_tst"), F.col("rate_per_unit").alias("_rate"))
    c = c.join(tk, c["task_id"] == tk["_tid"], "left")
    err = first_error(
        (F.col("_qbad"), "CONSTRAINT"),
        (F.col("task_id").isNull(), "TASK_REQUIRED"),
        (F.col("quantity").isNull() | (F.col("quantity") <= 0), "QTY_INVALID"),
        (F.col("_tid").isNull(), "TASK_NOT_FOUND"),
        ((F.col("actor_id") != F.col("_temp")) & ~F.col("actor_role").isin(*MANAGER_ROLES), "FORBIDDEN"),
        (F.col("_tst") == "cancelled", "TASK_CANCELLED"),
        ((F.col("quantity") * F.col("_rate")).try_cast("decimal(16,2)").isNull(), "CONSTRAINT"),
    )
    c = c.withColumn("error", err)
    candidates = c.where(F.col("error").isNull()).select(
        "call_id", "ts", "task_id", "quantity", F.col("_plan").alias("plan"), F.col("_done0").alias("done0"))
    # Tasks whose candidate calls all fit under the plan accept every call: their running count is
    # a window sum, computed in the JVM. Only contested tasks go through the sequential fold.
    totals = candidates.groupBy(F.col("task_id").alias("_tt")).agg(F.sum("quantity").alias("_tot"))
    candidates = candidates.join(totals, F.col("task_id") == F.col("_tt"), "inner")
    fits = (F.col("done0") + F.col("_tot")) <= F.col("plan")
    running = (Window.partitionBy("task_id").orderBy("ts", "call_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fast = candidates.where(fits).select(
        "call_id", F.lit(False).alias("over_plan"),
        (F.col("done0") + F.sum("quantity").over(running)).cast("int").alias("done_after"))
    contested = candidates.where(~fits).drop("_tt", "_tot")
    slow = ordered_fold(contested, "task_id", ["ts", "call_id"], _WORK_OUT, _work_start, _work_step)
    folded = fast.unionByName(slow.select("call_id", "over_plan", "done_after"))
    folded = folded.select(F.col("call_id").alias("_fc"), "over_plan", "done_after")
    x = c.join(folded, c["call_id"] == folded["_fc"], "left")
    error = F.when(F.col("over_plan"), F.lit("QTY_OVER_PLAN")).otherwise(F.col("error"))
    amount = (F.col("quantity") * F.col("_rate")).try_cast("decimal(16,2)")
    return x.select("call_id", "ts", "actor_id", "task_id", "quantity", error.alias("error_code"),
                    F.when(error.isNull(), F.col("done_after")).alias("done_after"),
                    F.when(error.isNull(), amount).alias("total_amount"), "note")


def submit_work_outcomes_around(spark: SparkSession, source, cancels: DataFrame) -> DataFrame:
    """Decide submit_work calls when tasks are cancelled in between: those before their task's
    cancellation count, later ones are refused. ``source`` holds the tasks as before ``cancels``."""
    t = tables(spark, source)
    first = (cancels.where(F.col("error_code").isNull()).groupBy(F.col("task_id").alias("_cancelled"))
             .agg(F.min(F.struct("ts", "call_id")).alias("_at")))
    calls = command_calls(t, ["submit_work"])
    late = F.coalesce(F.struct("ts", "call_id") > F.col("_at"), F.lit(False))
    marked = (calls.withColumn("_task", arg_long("task_id")).join(first, F.col("_task") == F.col("_cancelled"), "left")
              .withColumn("_late", late))
    before = t.with_checked_calls(marked.where(~F.col("_late")).select(*calls.columns))
    after = t.with_tables(tasks=tasks_after_cancel(t.tasks, cancels)).with_checked_calls(marked.where("_late").select(*calls.columns))
    return submit_work_outcomes(spark, before).unionByName(submit_work_outcomes(spark, after))


def booked_work(outcomes: DataFrame, tasks: DataFrame) -> DataFrame:
    """Accepted submissions as ledger rows: id = call_id, at the task's employee, stage and rate."""
    ok = outcomes.where(F.col("error_code").isNull())
    tk = tasks.select(F.col("id").alias("_tid"), F.col("batch_id"), F.col("employee_id"), F.col("stage"),
                      F.col("rate_per_unit"))
    x = ok.join(tk, ok["task_id"] == tk["_tid"], "inner")
    return x.select(F.col("call_id").alias("id"), "task_id", "batch_id", "employee_id", "stage", "quantity",
                    "rate_per_unit", "total_amount", "note",
                    F.col("actor_id").alias("created_by"), F.col("ts").alias("created_at"))


def merge_task_snapshot(tasks: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The next tasks snapshot after accepted submissions; untouched tasks keep every value.

    Accepted submissions are first reduced to one row per task, so the merge takes one row per
    key and a task never appears twice.
    """
    ok = outcomes.where(F.col("error_code").isNull())
    plan = tasks.select(F.col("id").alias("_pid"), F.col("planned_quantity").alias("_pq"))
    ok = ok.join(plan, ok["task_id"] == plan["_pid"], "inner")
    agg = ok.groupBy(F.col("task_id").alias("_tid")).agg(
        F.sum("quantity").alias("_added"), F.max("ts").alias("_last"),
        F.min(F.when(F.col("done_after") >= F.col("_pq"), F.col("ts"))).alias("_reach_ts"))
    x = tasks.join(agg, tasks["id"] == agg["_tid"], "left")
    touched = F.col("_tid").isNotNull()
    done = (F.col("completed_quantity") + F.coalesce(F.col("_added"), F.lit(0))).cast("int")
    cols = []
    for name in tasks.columns:
        if name == "completed_quantity":
            cols.append(F.when(touched, done).otherwise(F.col(name)).alias(name))
        elif name == "status":
            cols.append(F.when(touched, F.when(done >= F.col("planned_quantity"), "completed")
                               .otherwise("in_progress")).otherwise(F.col(name)).alias(name))
        elif name == "completed_at":
            cols.append(F.when(touched & F.col("_reach_ts").isNotNull(), F.col("_reach_ts"))
                        .otherwise(F.col(name)).alias(name))
        elif name == "updated_at":
            cols.append(F.when(touched, F.col("_last")).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return x.select(*cols)


def tasks_after_updates(tasks: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The next tasks snapshot: each task as left by its last accepted update."""
    last = outcomes.where(F.col("error_code").isNull()).groupBy(F.col("task_id").alias("_u")).agg(
        F.max_by(F.struct("planned_quantity", "rate_per_unit", "status_after", "size", "notes", "ts"),
                 F.struct("ts", "call_id")).alias("u"))
    x = tasks.join(last, tasks["id"] == last["_u"], "left")
    new = {"planned_quantity": "u.planned_quantity", "rate_per_unit": "u.rate_per_unit", "status": "u.status_after",
           "size": "u.size", "notes": "u.notes", "updated_at": "u.ts"}
    return x.select(*[F.when(F.col("_u").isNotNull(), F.col(new[c])).otherwise(F.col(c)).alias(c) if c in new
                      else F.col(c) for c in tasks.columns])


def tasks_after_cancel(tasks: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The next tasks snapshot with the named tasks cancelled."""
    last = outcomes.where(F.col("error_code").isNull()).groupBy(F.col("task_id").alias("_u")).agg(F.max("ts").alias("_ts"))
    x = tasks.join(last, tasks["id"] == last["_u"], "left")
    new = {"status": F.lit("cancelled"), "updated_at": F.col("_ts")}
    return x.select(*[F.when(F.col("_u").isNotNull(), new[c]).otherwise(F.col(c)).alias(c) if c in new
                      else F.col(c) for c in tasks.columns])


def task_completed_messages(outcomes: DataFrame, t) -> DataFrame:
    """One task_completed message to the admin role per accepted submission."""
    from ..inbox import message_rows

    ok = outcomes.where(F.col("error_code").isNull())
    tk = t.tasks.select(F.col("id").alias("_tid"), F.col("batch_id"), F.col("stage"))
    bn = t.batches.select(F.col("id").alias("_bid"), F.col("name").alias("_bname"))
    en = t.employees.select(F.col("id").alias("_eid"), F.col("full_name").alias("_ename"))
    x = (ok.join(tk, ok["task_id"] == tk["_tid"], "inner").join(bn, F.col("batch_id") == F.col("_bid"), "left")
         .join(en, F.col("actor_id") == F.col("_eid"), "left"))
    text = F.concat_ws(" ", F.lit("Work submitted:"), F.col("_ename"), F.lit("-"), F.col("quantity").cast("string"),
                       F.lit("pcs,"), F.col("stage"), F.lit("on"), F.col("_bname"))
    return message_rows(x, "task_completed", text, role=F.lit("admin"), batch=F.col("batch_id"),
                        task=F.col("task_id"))


def create_tasks(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Apply create_task calls: accepted ones are added as pending tasks. One outcome row per
    distinct call."""
    t = tables(spark, source)
    done = publish("create-tasks", create_task_outcomes(spark, t), {
        "tasks_added": lambda o: not_held(new_tasks(o), t.tasks),
        "tasks": lambda o: t.tasks.unionByName(not_held(new_tasks(o), t.tasks))}, out_dir)
    return done.select("call_id", "ts", "actor_id", "batch_id", "employee_id", "stage", "planned_quantity", "rate_per_unit", "error_code")


def update_tasks(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Apply update_task calls in order; status is re-derived from the stored quantities. One outcome
    row per distinct call."""
    t = tables(spark, source)
    done = publish("update-tasks", update_task_outcomes(spark, t), {"tasks": lambda o: tasks_after_updates(t.tasks, o)}, out_dir)
    return done.select("call_id", "ts", "actor_id", "task_id", "error_code", "planned_quantity", "rate_per_unit", "status_after")


def cancel_tasks(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Apply cancel_task calls, whatever the task's status; booked pay stays. One outcome row per
    distinct call."""
    t = tables(spark, source)
    return publish("cancel-tasks", cancel_task_outcomes(spark, t), {"tasks": lambda o: tasks_after_cancel(t.tasks, o)}, out_dir)


def submit_work(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Book submit_work calls: accepted ones are appended to the pay ledger, the tasks advance, and
    admins get a message for each. One outcome row per distinct call."""
    t = tables(spark, source)
    done = publish("submit-work", submit_work_outcomes(spark, t), {
        "work_records_added": lambda o: not_held(booked_work(o, t.tasks), t.work_records),
        "tasks": lambda o: merge_task_snapshot(t.tasks, o),
        "notifications_added": lambda o: task_completed_messages(o, t)}, out_dir)
    return done.drop("note")


def task_snapshot_merge(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Write the next tasks snapshot after the accepted work submissions, one row per task."""
    t = tables(spark, source)
    merged = write_table(merge_task_snapshot(t.tasks, submit_work_outcomes(spark, t)), out_dir or scratch_path(spark, "tasks"))
    return merged.select("id", "completed_quantity", "status", "completed_at", "updated_at")
