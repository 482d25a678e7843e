"""Batch commands: create, update, archive or cancel, reopen, and advance through stages."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ...functions.domains import BATCH_STAGES, OPEN_TASK_STATUSES, WORKING_STAGES
from ...functions.money import fabric_costs
from ...operators.fold import ordered_fold
from ...sources.gateway import arg, arg_bool, arg_long, arg_number, arg_whole, command_calls
from ...session import scratch_path
from ...sources.stored import StoredTable
from ...sources.tables import tables
from . import first_error, when_accepted
from .publish import not_held, publish

MONEY_OUT = ["fabric_unit", "fabric_price_usd", "usd_rate", "fabric_cost_usd", "fabric_cost", "sale_price_per_unit"]


# Numbers sent with a batch: argument, stored type and column. Only admins' prices and rate count.
STORED_NUMBERS = [("fabric_quantity", "decimal(12,2)", "a_qty"), ("fabric_price_usd", "decimal(14,2)", "a_price"),
                  ("usd_rate", "decimal(14,4)", "a_rate"), ("sale_price", "decimal(14,2)", "a_sale")]


def _too_large() -> F.Column:
    """Whether a number that counts does not fit its stored type."""
    quantity, *money = [arg_number(name).isNotNull() & arg_number(name).try_cast(kind).isNull() for name, kind, _ in STORED_NUMBERS]
    return quantity | ((F.col("actor_role") == "admin") & (money[0] | money[1] | money[2]))


def _batch_args(c: DataFrame) -> DataFrame:
    planned, planned_bad = arg_whole("planned_quantity")
    return c.select(
        "*", arg("name").alias("a_name"), arg("client").alias("a_client"), arg("product").alias("a_product"),
        arg("fabric_name").alias("a_fabric_name"), arg("fabric_unit").alias("a_unit"),
        *[arg_number(name).try_cast(kind).alias(out) for name, kind, out in STORED_NUMBERS],
        _too_large().alias("a_too_large"),
        planned.alias("a_planned"), planned_bad.alias("a_planned_bad"), arg("notes").alias("a_notes"))


def create_batch_outcomes(spark: SparkSession, source) -> DataFrame:
    """Validate create_batch calls; accepted ones start active in cutting (id = call_id).

    Money fields are kept only when an admin sends them; fabric cost is computed from them.
    """
    t = tables(spark, source)
    c = _batch_args(command_calls(t, ["create_batch"]))
    err = first_error(
        (F.col("a_planned") <= 0, "QTY_INVALID"),
        (F.col("a_name").isNull() | F.col("a_planned_bad") | F.col("a_too_large"), "CONSTRAINT"),
    )
    c = c.withColumn("error", err)
    admin = F.col("actor_role") == "admin"
    c = c.withColumns({
        "fabric_unit": F.coalesce(F.col("a_unit"), F.lit("meter")),
        "fabric_price_usd": F.when(admin, F.col("a_price")),
        "usd_rate": F.when(admin, F.col("a_rate")),
        "sale_price_per_unit": F.when(admin, F.col("a_sale")),
    })
    usd, som = fabric_costs(F.col("a_qty"), F.col("fabric_price_usd"), F.col("usd_rate"))
    c = c.withColumns({"fabric_cost_usd": usd, "fabric_cost": som})
    return c.select("call_id", "ts", "actor_id", F.col("error").alias("error_code"),
                    *[when_accepted(F.col(m)).alias(m) for m in MONEY_OUT],
                    "a_name", "a_client", "a_product", "a_fabric_name", "a_qty", "a_planned", "a_notes")


def new_batches(outcomes: DataFrame) -> DataFrame:
    """Accepted create_batch outcomes as batch rows."""
    ok = outcomes.where(F.col("error_code").isNull())
    return ok.select(
        F.col("call_id").alias("id"), F.col("a_name").alias("name"), F.col("a_client").alias("client_name"),
        F.col("a_product").alias("product_type"), F.col("a_fabric_name").alias("fabric_name"), "fabric_unit",
        F.col("a_qty").alias("fabric_quantity"), "fabric_price_usd", "usd_rate", "fabric_cost_usd", "fabric_cost",
        F.col("a_planned").alias("planned_quantity"), F.lit(None).cast("int").alias("actual_quantity"),
        "sale_price_per_unit", F.lit("cutting").alias("current_stage"), F.lit("active").alias("status"),
        F.col("actor_id").alias("created_by"), F.col("a_notes").alias("notes"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"), F.lit(None).cast("timestamp").alias("completed_at"),
        F.lit(None).cast("timestamp").alias("archived_at"))


def update_batch_outcomes(spark: SparkSession, source) -> DataFrame:
    """Apply update_batch calls in order: a full overwrite of the descriptive fields.

    Admins set prices and rate; others keep the batch's current values, which include earlier
    accepted admin calls. The unit changes only when given. Running "last admin value" and
    "last given unit" are window aggregates over each batch's accepted calls in order.
    """
    t = tables(spark, source)
    c = _batch_args(command_calls(t, ["update_batch"]))
    actual, actual_bad = arg_whole("actual_quantity")
    c = c.select("*", arg_long("id").alias("batch_id"), actual.alias("a_actual"), actual_bad.alias("a_actual_bad"))
    b = t.batches.select(F.col("id").alias("_bid"), F.col("fabric_unit").alias("_unit0"),
                         F.col("fabric_price_usd").alias("_price0"), F.col("usd_rate").alias("_rate0"),
                         F.col("sale_price_per_unit").alias("_sale0"))
    c = c.join(b, c["batch_id"] == b["_bid"], "left")
    err = first_error(
        (F.col("_bid").isNull(), "NOT_FOUND"),
        (F.col("a_planned") <= 0, "QTY_INVALID"),
        (F.col("a_name").isNull() | (F.col("a_actual") < 0) | F.col("a_planned_bad") | F.col("a_actual_bad")
         | F.col("a_too_large"),
         "CONSTRAINT"),
    )
    c = c.withColumn("error", err)
    ok = c.where(F.col("error").isNull())
    running = (Window.partitionBy("batch_id").orderBy("ts", "call_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    admin_money = F.when(F.col("actor_role") == "admin", F.struct(
        F.col("a_price").alias("p"), F.col("a_rate").alias("r"), F.col("a_sale").alias("s")))
    ok = ok.withColumns({
        "_money": F.last(admin_money, ignorenulls=True).over(running),
        "_unit": F.last(F.col("a_unit"), ignorenulls=True).over(running),
    })
    has_money = F.col("_money").isNotNull()
    ok = ok.withColumns({
        "fabric_unit": F.coalesce(F.col("_unit"), F.col("_unit0")),
        "fabric_price_usd": F.when(has_money, F.col("_money.p")).otherwise(F.col("_price0")),
        "usd_rate": F.when(has_money, F.col("_money.r")).otherwise(F.col("_rate0")),
        "sale_price_per_unit": F.when(has_money, F.col("_money.s")).otherwise(F.col("_sale0")),
    })
    usd, som = fabric_costs(F.col("a_qty"), F.col("fabric_price_usd"), F.col("usd_rate"))
    ok = ok.withColumns({"fabric_cost_usd": usd, "fabric_cost": som})
    rejected = c.where(F.col("error").isNotNull())
    for m in MONEY_OUT:
        rejected = rejected.withColumn(m, F.lit(None).cast(ok.schema[m].dataType))
    cols = ["call_id", "ts", "actor_id", "batch_id", F.col("error").alias("error_code"), *MONEY_OUT,
            "a_name", "a_client", "a_product", "a_fabric_name", "a_qty", "a_planned", "a_actual", "a_notes"]
    return ok.select(*cols).unionByName(rejected.select(*cols))


def batches_after_updates(batches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The next batches snapshot: each batch as left by its last accepted update."""
    ok = outcomes.where(F.col("error_code").isNull())
    last = ok.groupBy(F.col("batch_id").alias("_u")).agg(F.max_by(F.struct(*ok.columns), F.struct("ts", "call_id"))
                                                          .alias("u"))
    x = batches.join(last, batches["id"] == last["_u"], "left")
    hit = F.col("_u").isNotNull()
    repl = {"name": "a_name", "client_name": "a_client", "product_type": "a_product", "fabric_name": "a_fabric_name",
            "fabric_quantity": "a_qty", "planned_quantity": "a_planned", "actual_quantity": "a_actual",
            "notes": "a_notes", "updated_at": "ts", **{m: m for m in MONEY_OUT}}
    return x.select(*[F.when(hit, F.col(f"u.{repl[c]}")).otherwise(F.col(c)).cast(batches.schema[c].dataType).alias(c)
                      if c in repl else F.col(c) for c in batches.columns])


def close_batch_outcomes(spark: SparkSession, source) -> DataFrame:
    """Check archive_batch and cancel_batch calls, from any status; tasks are untouched."""
    t = tables(spark, source)
    c = command_calls(t, ["archive_batch", "cancel_batch"]).withColumn("batch_id", arg_long("id"))
    b = t.batches.select(F.col("id").alias("_bid"))
    c = c.join(b, c["batch_id"] == b["_bid"], "left").withColumn(
        "error", first_error((F.col("_bid").isNull(), "NOT_FOUND")))
    status = F.when(F.col("fn") == "archive_batch", "archived").otherwise("cancelled")
    return c.select("call_id", "ts", "fn", "actor_id", "batch_id", F.col("error").alias("error_code"),
                    when_accepted(status).alias("status_after"))


def batches_after_close(batches: DataFrame, outcomes: DataFrame) -> DataFrame:
    ok = outcomes.where(F.col("error_code").isNull())
    last = ok.groupBy(F.col("batch_id").alias("_u")).agg(
        F.max_by("status_after", F.struct("ts", "call_id")).alias("_st"),
        F.max(F.when(F.col("status_after") == "archived", F.col("ts"))).alias("_arch"),
        F.max("ts").alias("_ts"))
    x = batches.join(last, batches["id"] == last["_u"], "left")
    return x.select(*[F.coalesce(F.col("_st"), F.col(c)).alias(c) if c == "status"
                      else F.coalesce(F.col("_arch"), F.col(c)).alias(c) if c == "archived_at"
                      else F.coalesce(F.col("_ts"), F.col(c)).alias(c) if c == "updated_at"
                      else F.col(c) for c in batches.columns])


def reopen_batch_outcomes(spark: SparkSession, source) -> DataFrame:
    """Check reopen_batch calls: active again at the chosen stage, completion time cleared."""
    t = tables(spark, source)
    c = command_calls(t, ["reopen_batch"]).select("*", arg_long("id").alias("batch_id"), arg("stage").alias("stage"))
    b = t.batches.select(F.col("id").alias("_bid"))
    c = c.join(b, c["batch_id"] == b["_bid"], "left")
    err = first_error((F.col("stage").isNull() | ~F.col("stage").isin(*BATCH_STAGES), "CONSTRAINT"),
                      (F.col("_bid").isNull(), "NOT_FOUND"))
    c = c.withColumn("error", err)
    return c.select("call_id", "ts", "actor_id", "batch_id", F.col("error").alias("error_code"),
                    when_accepted(F.col("stage")).alias("stage_after"))


def batches_after_reopen(batches: DataFrame, outcomes: DataFrame) -> DataFrame:
    ok = outcomes.where(F.col("error_code").isNull())
    last = ok.groupBy(F.col("batch_id").alias("_u")).agg(
        F.max_by("stage_after", F.struct("ts", "call_id")).alias("_stage"), F.max("ts").alias("_ts"))
    x = batches.join(last, batches["id"] == last["_u"], "left")
    hit = F.col("_u").isNotNull()
    return x.select(*[F.when(hit, F.lit("active")).otherwise(F.col(c)).alias(c) if c == "status"
                      else F.when(hit, F.col("_stage")).otherwise(F.col(c)).alias(c) if c == "current_stage"
                      else F.when(hit, F.lit(None)).otherwise(F.col(c)).cast("timestamp").alias(c) if c == "completed_at"
                      else F.when(hit, F.col("_ts")).otherwise(F.col(c)).alias(c) if c == "updated_at"
                      else F.col(c) for c in batches.columns])


def batches_after_status_calls(batches: DataFrame, closed: DataFrame, reopened: DataFrame) -> DataFrame:
    """The next batches snapshot after closing and reopening calls: each batch's last call decides."""
    last = closed.where(F.col("error_code").isNull()).groupBy("batch_id").agg(F.max(F.struct("ts", "call_id")).alias("_closed"))
    x = reopened.join(last, "batch_id", "left")
    undone = F.coalesce(F.struct("ts", "call_id") < F.col("_closed"), F.lit(False))
    earlier = batches_after_reopen(batches, x.where(undone))
    return batches_after_reopen(batches_after_close(earlier, closed), x.where(~undone))


_STAGE_OUT = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("open_tasks", T.LongType()),
    T.StructField("needs_force", T.BooleanType()),
    T.StructField("new_stage", T.StringType()),
    T.StructField("status_after", T.StringType()),
])

_NEXT = dict(zip(BATCH_STAGES[:-1], BATCH_STAGES[1:]))


def _stage_start(row):
    return [row.stage0, row.status0]


def move_stage(state, row):
    """Apply one advance_stage call to a batch's (stage, status): the new state, and the call's outcome."""
    stage, status = state
    if status not in ("active", "paused"):
        return state, (row.call_id, "BATCH_NOT_ACTIVE", None, None, None, None)
    if stage == "completed":
        return state, (row.call_id, "ALREADY_COMPLETED", None, None, None, None)
    open_n = getattr(row, f"open_{stage}", 0) if stage in WORKING_STAGES else 0
    open_n = 0 if pd.isna(open_n) else int(open_n)
    force = bool(row.force)
    if open_n > 0 and force and not row.is_admin:
        return state, (row.call_id, "FORCE_REQUIRES_ADMIN", None, None, None, None)
    if open_n > 0 and not force:
        return state, (row.call_id, None, open_n, True, None, status)
    stage = _NEXT.get(stage)
    if stage == "completed":
        status = "completed"
    return [stage, status], (row.call_id, None, open_n, False, stage, status)


def open_task_counts(tasks: DataFrame) -> DataFrame:
    """Pending and in-progress tasks of each batch (``_ob``), in a column ``open_<stage>`` for each stage."""
    counts = (tasks.where(F.col("status").isin(*OPEN_TASK_STATUSES) & F.col("stage").isin(*WORKING_STAGES))
              .groupBy(F.col("batch_id").alias("_ob")).pivot("stage", WORKING_STAGES).agg(F.count(F.lit(1))))
    return counts.select("_ob", *[F.col(s).alias(f"open_{s}") for s in WORKING_STAGES])


def advance_stage_outcomes(spark: SparkSession, source) -> DataFrame:
    """Apply advance_stage calls per batch in (ts, call_id) order.

    Open tasks (pending or in progress, from the tasks table as given) of the current stage
    block a move: an unforced call is accepted with ``needs_force`` and changes nothing, a
    forced one needs an admin. Leaving packing completes the batch.
    """
    t = tables(spark, source)
    c = command_calls(t, ["advance_stage"]).select(
        "*", arg_long("id").alias("batch_id"), F.coalesce(arg_bool("force"), F.lit(False)).alias("force"))
    b = t.batches.select(F.col("id").alias("_bid"), F.col("current_stage").alias("stage0"),
                         F.col("status").alias("status0"))
    c = c.join(b, c["batch_id"] == b["_bid"], "left").join(open_task_counts(t.tasks), F.col("batch_id") == F.col("_ob"), "left")
    c = c.withColumn("error", first_error((F.col("_bid").isNull(), "NOT_FOUND")))
    cand = c.where(F.col("error").isNull()).select(
        "call_id", "ts", "batch_id", "force", (F.col("actor_role") == "admin").alias("is_admin"),
        "stage0", "status0", *[F.coalesce(F.col(f"open_{s}"), F.lit(0)).alias(f"open_{s}") for s in WORKING_STAGES])
    folded = ordered_fold(cand, "batch_id", ["ts", "call_id"], _STAGE_OUT, _stage_start, move_stage)
    folded = folded.select(F.col("call_id").alias("_fc"), F.col("error").alias("_ferr"), "open_tasks",
                           "needs_force", "new_stage", "status_after")
    x = c.join(folded, c["call_id"] == folded["_fc"], "left")
    return x.select("call_id", "ts", "actor_id", "batch_id", F.coalesce("error", "_ferr").alias("error_code"),
                    "open_tasks", "needs_force", "new_stage", "status_after")


def batches_after_stages(batches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The next batches snapshot after accepted stage moves."""
    moved = outcomes.where(F.col("error_code").isNull() & F.col("new_stage").isNotNull())
    last = moved.groupBy(F.col("batch_id").alias("_u")).agg(
        F.max_by(F.struct("new_stage", "status_after", "ts"), F.struct("ts", "call_id")).alias("m"),
        F.min(F.when(F.col("new_stage") == "completed", F.col("ts"))).alias("_done_ts"))
    x = batches.join(last, batches["id"] == last["_u"], "left")
    hit = F.col("_u").isNotNull()
    return x.select(*[F.when(hit, F.col("m.new_stage")).otherwise(F.col(c)).alias(c) if c == "current_stage"
                      else F.when(hit, F.col("m.status_after")).otherwise(F.col(c)).alias(c) if c == "status"
                      else F.coalesce(F.col("_done_ts"), F.col(c)).alias(c) if c == "completed_at"
                      else F.when(hit, F.col("m.ts")).otherwise(F.col(c)).alias(c) if c == "updated_at"
                      else F.col(c) for c in batches.columns])


def create_batches(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Apply create_batch calls: accepted ones are added, active and in cutting. One outcome row per
    distinct call."""
    t = tables(spark, source)
    done = publish("create-batches", create_batch_outcomes(spark, t),
                   {"batches_added": lambda o: not_held(new_batches(o), t.batches),
                    "batches": lambda o: t.batches.unionByName(not_held(new_batches(o), t.batches))}, out_dir)
    return done.select("call_id", "ts", "actor_id", "error_code", *MONEY_OUT)


def _changing(name: str, outcomes, after, spark: SparkSession, source, out_dir: str | None) -> DataFrame:
    t = tables(spark, source)
    return publish(name, outcomes(spark, t), {"batches": lambda o: after(t.batches, o)}, out_dir)


def update_batches(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Apply update_batch calls in order: a full overwrite of the descriptive fields. One outcome row
    per distinct call."""
    done = _changing("update-batches", update_batch_outcomes, batches_after_updates, spark, source, out_dir)
    return done.select("call_id", "ts", "actor_id", "batch_id", "error_code", *MONEY_OUT)


def close_batches(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Apply archive_batch and cancel_batch calls, from any status; tasks are untouched."""
    return _changing("close-batches", close_batch_outcomes, batches_after_close, spark, source, out_dir)


def reopen_batches(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Apply reopen_batch calls: active again at the chosen stage, completion time cleared."""
    return _changing("reopen-batches", reopen_batch_outcomes, batches_after_reopen, spark, source, out_dir)


def advance_stages(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Apply advance_stage calls per batch in (ts, call_id) order. One outcome row per distinct call."""
    done = _changing("advance-stages", advance_stage_outcomes, batches_after_stages, spark, source, out_dir)
    return done.select("call_id", "ts", "actor_id", "batch_id", "error_code", "open_tasks", "needs_force", "new_stage")


def merge_batch_edits(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Merge the batches that calls created or edited into the stored batches, by month of creation, and
    return the new snapshot. Months without changes are not written again."""
    t = tables(spark, source)
    stored = StoredTable(spark, out_dir or scratch_path(spark, "stored-batches"), t.batches.schema, F.date_format("created_at", "yyyy-MM"))
    stored.create(t.batches)
    edits = update_batch_outcomes(spark, t).where("error_code is null")
    edited = batches_after_updates(t.batches.join(edits.select(F.col("batch_id").alias("id")), "id", "left_semi"), edits)
    added = not_held(new_batches(create_batch_outcomes(spark, t)), t.batches)
    stored.merge(edited.unionByName(added.select(edited.columns)), "id")
    return stored.read()
