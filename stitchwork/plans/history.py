"""The history of batches, rebuilt from the gateway log.

Calls of several kinds act on the same batch: creating, advancing, archiving, cancelling and reopening.
They are applied together, in one (ts, call_id) order, as each depends on what the ones before it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.domains import BATCH_STAGES, WORKING_STAGES
from ..operators.fold import ordered_fold
from ..sources.gateway import arg, arg_bool, arg_long, command_calls
from ..sources.tables import tables
from .commands import CALL_ORDER
from .commands.batches import create_batch_outcomes, move_stage, open_task_counts

_CHANGE = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("call_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("stage", T.StringType()), T.StructField("status", T.StringType()), T.StructField("changed", T.BooleanType())])


def _opening(row):
    return (row.stage0, row.status0) if row.stage0 is not None else None


def _apply(state, row):
    """A batch is its stage and status, or None before it is created."""
    if row.fn == "create_batch":
        after = ("cutting", "active")
    elif state is None:
        after = None
    elif row.fn == "reopen_batch":
        after = (row.stage, "active")
    elif row.fn == "advance_stage":
        after = tuple(move_stage(state, row)[0])
    else:
        after = (state[0], "archived" if row.fn == "archive_batch" else "cancelled")
    return after, (row.batch_id, row.call_id, row.ts, *(after or (None, None)), after != state)


def batch_changes(spark: SparkSession, source) -> DataFrame:
    """Every accepted call that changed a batch's stage or status, with what it left."""
    t = tables(spark, source)
    created = create_batch_outcomes(spark, t).where("error_code is null").select(
        "call_id", "ts", F.lit("create_batch").alias("fn"), F.col("call_id").alias("batch_id"), F.lit(None).cast("string").alias("stage"),
        F.lit(False).alias("force"), F.lit(False).alias("is_admin"))
    calls = command_calls(t, ["advance_stage", "archive_batch", "cancel_batch", "reopen_batch"]).where("error_code is null").select(
        "call_id", "ts", "fn", arg_long("id").alias("batch_id"), arg("stage").alias("stage"),
        F.coalesce(arg_bool("force"), F.lit(False)).alias("force"), (F.col("actor_role") == "admin").alias("is_admin"))
    calls = calls.where((F.col("fn") != "reopen_batch") | F.col("stage").isin(*BATCH_STAGES))
    opening = t.batches.select(F.col("id").alias("batch_id"), F.col("current_stage").alias("stage0"), F.col("status").alias("status0"))
    events = (calls.where("batch_id is not null").unionByName(created).join(opening, "batch_id", "left")
              .join(open_task_counts(t.tasks).withColumnRenamed("_ob", "batch_id"), "batch_id", "left")
              .fillna(0, [f"open_{s}" for s in WORKING_STAGES]))
    return ordered_fold(events, "batch_id", CALL_ORDER, _CHANGE, _opening, _apply).where("changed").drop("changed")


def batch_history(spark: SparkSession, source) -> DataFrame:
    """One row per version of a batch, a stretch of time with the same stage and status.

    A stored batch opens with version 1, which has no start; a batch that a call creates starts with it.
    The last version has no end.
    """
    t = tables(spark, source)
    opening = t.batches.select(F.col("id").alias("batch_id"), F.lit(None).cast("long").alias("call_id"), F.lit(None).cast("timestamp").alias("ts"),
                               F.col("current_stage").alias("stage"), "status")
    in_order = Window.partitionBy("batch_id").orderBy(F.col("ts").asc_nulls_first(), "call_id")
    return opening.unionByName(batch_changes(spark, t)).select(
        "batch_id", F.row_number().over(in_order).alias("version"), "stage", "status", F.col("ts").alias("valid_from"),
        F.lead("ts").over(in_order).alias("valid_to"), "call_id")
