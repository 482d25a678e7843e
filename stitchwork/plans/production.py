"""Production flow: stage gates, task and batch progress, task lists and ledger reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.domains import (BATCH_STAGES, FINISHED_TASK_STATUSES, MANAGER_ROLES, OPEN_TASK_STATUSES,
                                 TASK_STAGES, WORKING_STAGES, is_live, next_batch_stage, position)
from ..functions.money import total
from ..operators.ledger import distinct_ledger
from ..operators.numbering import newest_first, number_rows, oldest_first
from ..sources.tables import tables


def open_tasks_by_stage(tasks: DataFrame) -> DataFrame:
    """Pending or in-progress tasks per (batch, stage); technologist tasks never block."""
    return (tasks.where(F.col("status").isin(*OPEN_TASK_STATUSES) & (F.col("stage") != "technologist"))
            .groupBy("batch_id", "stage").agg(F.count(F.lit(1)).alias("open_tasks")))


def stage_gate(spark: SparkSession, source) -> DataFrame:
    """Per batch: unfinished tasks of the current stage, whether a move needs force, next stage."""
    t = tables(spark, source)
    b = t.batches.select(F.col("id").alias("batch_id"), "current_stage")
    o = open_tasks_by_stage(t.tasks)
    out = b.join(o, (b["batch_id"] == o["batch_id"]) & (b["current_stage"] == o["stage"]), "left")
    open_n = F.when(b["current_stage"] == "completed", F.lit(0)).otherwise(
        F.coalesce(o["open_tasks"], F.lit(0))).cast("long")
    return out.select(b["batch_id"], b["current_stage"], open_n.alias("open_tasks"),
                      (open_n > 0).alias("needs_force"), next_batch_stage(b["current_stage"]).alias("next_stage"))


def task_progress(spark: SparkSession, source) -> DataFrame:
    """Per task: remaining pieces, whole percent done (exact half-up), open flag, remaining value."""
    tk = tables(spark, source).tasks
    planned = F.col("planned_quantity").cast("long")
    done = F.col("completed_quantity").cast("long")
    remaining = (planned - done)
    pct = F.when(planned > 0, F.expr("(200L * completed_quantity + planned_quantity) div (2L * planned_quantity)"))
    return tk.select(
        "id", remaining.cast("int").alias("remaining"), pct.cast("int").alias("percent_done"),
        F.col("status").isin(*OPEN_TASK_STATUSES).alias("is_open"),
        total(remaining * F.col("rate_per_unit")).alias("remaining_value"))


def batch_progress(spark: SparkSession, source) -> DataFrame:
    """Four rows per batch, one per working stage: done, current or todo, and the shown quantity."""
    b = tables(spark, source).batches
    stages = F.array(*[F.lit(s) for s in WORKING_STAGES])
    cur = position("current_stage", BATCH_STAGES)
    x = b.select(F.col("id").alias("batch_id"), "current_stage", cur.alias("_cur"),
                 F.coalesce(F.col("actual_quantity"), F.col("planned_quantity")).alias("shown_quantity"),
                 F.posexplode(stages).alias("_p", "stage"))
    pos = (F.col("_p") + 1).cast("int")
    state = (F.when((F.col("current_stage") == "completed") | ((F.col("_cur") > 0) & (pos < F.col("_cur"))), "done")
             .when(F.col("stage") == F.col("current_stage"), "current").otherwise("todo"))
    return x.select("batch_id", "stage", pos.alias("stage_pos"), state.alias("state"), "shown_quantity")


TASK_ITEM = ["id", "employee_id", "planned_quantity", "completed_quantity", "rate_per_unit", "status", "created_at"]


def tasks_by_stage(spark: SparkSession, source) -> DataFrame:
    """Per (batch, stage) with tasks: the stage's place and its tasks, oldest first."""
    tk = tables(spark, source).tasks
    keyed = F.struct(F.col("created_at").alias("k1"), F.col("id").alias("k2"),
                     F.struct(*[F.col(c) for c in TASK_ITEM]).alias("v"))
    g = tk.groupBy("batch_id", "stage").agg(F.sort_array(F.collect_list(keyed)).alias("_l"))
    return g.select("batch_id", "stage", position("stage", TASK_STAGES).alias("stage_pos"),
                    F.transform("_l", lambda e: e["v"]).alias("tasks"))


def task_tab_counts(spark: SparkSession, source) -> DataFrame:
    """Per employee holding tasks: how many are open and how many finished."""
    tk = tables(spark, source).tasks
    st = F.col("status")
    return tk.groupBy("employee_id").agg(
        F.count_if(st.isin(*OPEN_TASK_STATUSES)).alias("open_tasks"),
        F.count_if(st.isin(*FINISHED_TASK_STATUSES)).alias("finished_tasks"))


def my_tasks(spark: SparkSession, source) -> DataFrame:
    """Each employee's tasks with batch name and earnings at the current rate, in work order."""
    t = tables(spark, source)
    names = t.batches.select(F.col("id").alias("_bid"), F.col("name").alias("batch_name"))
    x = t.tasks.join(names, t.tasks["batch_id"] == names["_bid"], "inner")
    x = x.withColumns({
        "earned": total(F.col("completed_quantity") * F.col("rate_per_unit")),
        "_rank": F.when(F.col("status") == "in_progress", 0).when(F.col("status") == "pending", 1).otherwise(2),
    })
    x = number_rows(x, [F.col("_rank").asc(), F.col("created_at").desc_nulls_last(), F.col("id").asc()], part=F.struct("_rank", newest_first("created_at")),
                    by=["employee_id"])
    return x.select("employee_id", F.col("id").alias("task_id"), "batch_id", "batch_name", "stage",
                    "planned_quantity", "completed_quantity", "rate_per_unit", "status", "earned", "pos")


def batch_tasks(spark: SparkSession, source) -> DataFrame:
    """Every batch's tasks with the assignee's name, oldest first."""
    t = tables(spark, source)
    names = t.employees.select(F.col("id").alias("_eid"), F.col("full_name").alias("employee_name"))
    x = t.tasks.join(names, t.tasks["employee_id"] == names["_eid"], "inner")
    x = number_rows(x, [F.col("created_at").asc_nulls_last(), F.col("id").asc()], part=oldest_first("created_at"), by=["batch_id"])
    return x.select("batch_id", F.col("id").alias("task_id"), "stage", "employee_id", "employee_name",
                    "planned_quantity", "completed_quantity", "rate_per_unit", "size", "status", "pos")


def _ledger_with_worker(t) -> DataFrame:
    led = distinct_ledger(t.work_records)
    names = t.employees.select(F.col("id").alias("_eid"), F.col("full_name").alias("employee_name"))
    return led.join(names, led["employee_id"] == names["_eid"], "inner").drop("_eid")


def batch_work_history(spark: SparkSession, source) -> DataFrame:
    """Each batch's distinct ledger rows with the worker's name, newest first."""
    t = tables(spark, source)
    x = number_rows(_ledger_with_worker(t), [F.col("created_at").desc_nulls_last(), F.col("id").asc()], part=newest_first("created_at"),
                    by=["batch_id"])
    return x.select("batch_id", "id", "employee_id", "employee_name", "stage", "quantity", "rate_per_unit",
                    "total_amount", "created_at", "pos")


def ledger_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Tasks whose stored completed counter disagrees with the work booked for them.

    Ledger rows of a task missing from ``tasks`` are reported with a null counter.
    """
    t = tables(spark, source)
    led = (distinct_ledger(t.work_records.select("id", "task_id", "quantity"))
           .groupBy(F.col("task_id").alias("_lt"))
           .agg(F.sum("quantity").cast("long").alias("ledger_quantity"), F.count(F.lit(1)).alias("ledger_rows")))
    tk = t.tasks.select(F.col("id").alias("_tid"), "completed_quantity")
    x = tk.join(led, tk["_tid"] == led["_lt"], "full_outer")
    x = x.select(F.coalesce("_tid", "_lt").alias("task_id"), "completed_quantity",
                 F.coalesce("ledger_quantity", F.lit(0).cast("long")).alias("ledger_quantity"),
                 F.coalesce("ledger_rows", F.lit(0).cast("long")).alias("ledger_rows"))
    return x.where(F.col("completed_quantity").isNull()
                   | (F.col("completed_quantity").cast("long") != F.col("ledger_quantity")))


def non_manager_actors(employees: DataFrame) -> DataFrame:
    return employees.where((F.col("status") == "active") & ~F.col("role").isin(*MANAGER_ROLES))


def visible_batches_of(batches: DataFrame, tasks: DataFrame, actors: DataFrame) -> DataFrame:
    """(employee_id, batch_id) for live batches the actor created or holds any task in."""
    live = batches.where(is_live()).select(F.col("id").alias("batch_id"), "created_by")
    created = live.where(F.col("created_by").isNotNull()).select(
        F.col("created_by").alias("employee_id"), "batch_id")
    live_ids = live.select(F.col("batch_id").alias("_b"))
    assigned = (tasks.select("employee_id", "batch_id").distinct()
                .join(live_ids, F.col("batch_id") == F.col("_b"), "left_semi"))
    pairs = created.unionByName(assigned).distinct()
    a = actors.select(F.col("id").alias("_a"))
    return pairs.join(a, pairs["employee_id"] == a["_a"], "left_semi")


def visible_batches(spark: SparkSession, source) -> DataFrame:
    """Which live batches each active non-manager may open. Managers see every live batch."""
    t = tables(spark, source)
    return visible_batches_of(t.batches, t.tasks, non_manager_actors(t.employees))


CARD_BATCH = ["id", "name", "client_name", "product_type", "fabric_name", "fabric_unit", "fabric_quantity",
              "planned_quantity", "actual_quantity", "current_stage", "status", "created_by", "notes",
              "created_at", "updated_at", "completed_at", "archived_at"]
CARD_MONEY = ["fabric_price_usd", "usd_rate", "fabric_cost_usd", "fabric_cost", "sale_price_per_unit"]
CARD_TASK = ["id", "employee_id", "employee_name", "stage", "planned_quantity", "completed_quantity",
             "rate_per_unit", "size", "status", "created_at"]
CARD_WORK = ["id", "employee_id", "employee_name", "stage", "quantity", "rate_per_unit", "total_amount", "created_at"]


def batch_cards(spark: SparkSession, source) -> DataFrame:
    """The batch card for every viewer of every visible batch.

    Managers see every live batch the same way, so their cards are written once per batch for
    each manager role (``viewer_id`` null): admins get money fields, work history and cost;
    technologists get neither. Each active non-manager gets a card per batch they may open,
    listing all tasks when they created the batch and only their own otherwise. No cross product
    of people and batches is formed.
    """
    from .costing import batch_cost_of

    t = tables(spark, source)
    names = t.employees.select(F.col("id").alias("_eid"), F.col("full_name").alias("employee_name"))
    tk = t.tasks.join(names, t.tasks["employee_id"] == names["_eid"], "left")
    task_item = F.struct(F.col("created_at").alias("k1"), F.col("id").alias("k2"),
                         F.struct(*[F.col(c) for c in CARD_TASK]).alias("v"))
    all_tasks = tk.groupBy("batch_id").agg(F.sort_array(F.collect_list(task_item)).alias("_t"))
    own_tasks = tk.groupBy("batch_id", "employee_id").agg(F.sort_array(F.collect_list(task_item)).alias("_t"))
    work_item = F.struct((-F.unix_micros("created_at")).alias("k1"), F.col("id").alias("k2"),
                         F.struct(*[F.col(c) for c in CARD_WORK]).alias("v"))
    history = (_ledger_with_worker(t).groupBy("batch_id")
               .agg(F.sort_array(F.collect_list(work_item)).alias("_h")))
    cost = batch_cost_of(t.batches, t.expenses, t.work_records)
    cost = cost.select("batch_id", F.struct(*[c for c in cost.columns if c != "batch_id"]).alias("cost"))

    live = t.batches.where(is_live())
    base = live.select(F.col("id").alias("batch_id"), F.struct(*CARD_BATCH).alias("batch"),
                       F.struct(*CARD_MONEY).alias("money"), "created_by")
    unwrap = lambda c: F.coalesce(F.transform(c, lambda e: e["v"]), F.array().cast(
        "array<struct<id:bigint,employee_id:bigint,employee_name:string,stage:string,planned_quantity:int,"
        "completed_quantity:int,rate_per_unit:decimal(14,2),size:string,status:string,created_at:timestamp>>"))
    work_t = ("array<struct<id:bigint,employee_id:bigint,employee_name:string,stage:string,quantity:int,"
              "rate_per_unit:decimal(14,2),total_amount:decimal(16,2),created_at:timestamp>>")

    mgr = (base.join(all_tasks, "batch_id", "left").join(history, "batch_id", "left").join(cost, "batch_id", "left"))
    roles = F.explode(F.array(*[F.lit(r) for r in MANAGER_ROLES])).alias("viewer_role")
    mgr = mgr.select("*", roles)
    is_admin = F.col("viewer_role") == "admin"
    manager_cards = mgr.select(
        F.lit(None).cast("bigint").alias("viewer_id"), "viewer_role", "batch_id", F.lit(True).alias("is_manager"),
        "batch", F.when(is_admin, F.col("money")).alias("money"), unwrap(F.col("_t")).alias("tasks"),
        F.when(is_admin, F.coalesce(F.transform("_h", lambda e: e["v"]), F.array().cast(work_t)))
         .otherwise(F.array().cast(work_t)).alias("work_history"),
        F.when(is_admin, F.col("cost")).alias("cost"))

    actors = non_manager_actors(t.employees).select(F.col("id").alias("viewer_id"), F.col("role").alias("viewer_role"))
    vis = visible_batches_of(t.batches, t.tasks, non_manager_actors(t.employees))
    v = (vis.join(actors, vis["employee_id"] == actors["viewer_id"], "inner").drop("employee_id")
         .join(base, "batch_id", "inner"))
    own = own_tasks.select(F.col("batch_id").alias("_ob"), F.col("employee_id").alias("_oe"),
                           F.col("_t").alias("_own"))
    # Only a batch's creator sees all its tasks, so only their card is joined to the whole list.
    creator = F.coalesce(F.col("created_by") == F.col("viewer_id"), F.lit(False))
    held = v.where(~creator).join(own, (F.col("batch_id") == F.col("_ob")) & (F.col("viewer_id") == F.col("_oe")), "left")
    v = v.where(creator).join(all_tasks, "batch_id", "left").unionByName(held.drop("_ob", "_oe").withColumnRenamed("_own", "_t"))
    own_cards = v.select(
        "viewer_id", "viewer_role", "batch_id", F.lit(False).alias("is_manager"), "batch",
        F.lit(None).cast(base.schema["money"].dataType).alias("money"),
        unwrap(F.col("_t")).alias("tasks"),
        F.array().cast(work_t).alias("work_history"),
        F.lit(None).cast(cost.schema["cost"].dataType).alias("cost"))
    return manager_cards.unionByName(own_cards)


def stage_output(spark: SparkSession, source) -> DataFrame:
    """What each production stage turned out month by month, with how many people and at what pay, and how
    long the batches that have left the stage had stayed in it.

    A stay lasts from the batch's first to its last booked work of the stage, and counts in the month of
    the last. The middle stays are found by position, so no task holds a whole month.
    """
    t = tables(spark, source)
    month = lambda ts: F.trunc(ts, "month")
    ledger = distinct_ledger(t.work_records.select("id", "batch_id", "employee_id", "stage", "quantity", "total_amount", "created_at"))
    output = (ledger.groupBy(month("created_at").alias("month"), "stage", "employee_id")
              .agg(F.sum("quantity").alias("pieces"), F.sum(total("total_amount")).alias("pay"))
              .groupBy("month", "stage").agg(F.sum("pieces").alias("pieces"), F.count("employee_id").alias("workers"), total(F.sum("pay")).alias("pay")))
    at = t.batches.select(F.col("id").alias("batch_id"), position("current_stage", BATCH_STAGES).alias("at"))
    stays = (ledger.where(F.col("stage").isin(*WORKING_STAGES)).groupBy("batch_id", "stage")
             .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last")).join(at, "batch_id")
             .where(F.col("at") > position("stage", BATCH_STAGES))
             .select(month("last").alias("month"), "stage", "batch_id", ((F.unix_micros("last") - F.unix_micros("first")) / 3.6e9).alias("hours")))
    stays = number_rows(stays, [F.col("hours"), F.col("batch_id")], part=F.floor(F.col("hours") / 24), by=["month", "stage"])
    left = stays.groupBy("month", "stage").agg(F.count("*").alias("batches_left"))
    middle = (stays.join(left, ["month", "stage"]).where((F.col("pos") * 2).between(F.col("batches_left"), F.col("batches_left") + 2))
              .groupBy("month", "stage").agg(F.first("batches_left").alias("batches_left"), F.avg("hours").alias("median_hours")))
    return output.join(middle, ["month", "stage"], "left").select(
        "month", "stage", "pieces", "workers", "pay", F.coalesce("batches_left", F.lit(0).cast("long")).alias("batches_left"), "median_hours")
