"""Unread counts kept current from the notification table and the gateway log, both streams.

The two streams are brought to one event layout and unioned. Each micro-batch adds its messages
and mark calls to histories kept in the checkpoint folder, then recounts only the recipient keys
it touched (a person ``p:<id>`` or a role ``r:<role>``): new messages count for their key, and a
mark call can change the keys of its caller's person and role. Counts per key are written in a
folder per micro-batch id, so a replayed batch overwrites its own output; the latest count of
each key, summed over an active employee's person and role keys, is the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.inbox import first_marks
from ..session import scratch_path
from ..sources.gateway import arg_long, checked_calls, distinct_calls
from ..sources.schema import SCHEMAS
from ..sources.tables import Tables, read_stream, table_path, tables

MARK_FUNCTIONS = ["mark_notification_read", "mark_all_read"]
_MSG_COLS = ["id", "recipient_id", "recipient_role", "message", "type", "is_read", "related_batch_id",
             "related_task_id", "related_advance_request_id", "created_at"]
_CALL_COLS = ["call_id", "ts", "token", "fn", "args"]


def events_stream(spark: SparkSession, notifications_path: str, calls_path: str,
                  max_files: int | None = None) -> DataFrame:
    """Messages and mark calls as one stream of events with a shared layout."""
    msgs = read_stream(spark, notifications_path, "notifications", max_files)
    calls = read_stream(spark, calls_path, "rpc_calls", max_files).where(F.col("fn").isin(*MARK_FUNCTIONS))
    msg_side = msgs.select(F.lit("msg").alias("kind"), F.struct(*_MSG_COLS).alias("msg"),
                           F.lit(None).cast(", ".join(f"{c}: {SCHEMAS['rpc_calls'][c].dataType.simpleString()}"
                                                      for c in _CALL_COLS).join(["struct<", ">"])).alias("call"))
    call_side = calls.select(F.lit("call").alias("kind"),
                             F.lit(None).cast(msgs.select(F.struct(*_MSG_COLS).alias("m")).schema["m"].dataType)
                             .alias("msg"), F.struct(*_CALL_COLS).alias("call"))
    return msg_side.unionByName(call_side)


def _key(person, role):
    return (F.when(person.isNotNull(), F.concat(F.lit("p:"), person.cast("string")))
            .when(role.isNotNull(), F.concat(F.lit("r:"), role)))


class UnreadCounter:
    def __init__(self, spark: SparkSession, opening: Tables, root: str):
        self.spark = spark
        self.t = opening
        self.root = root

    def process(self, batch: DataFrame, batch_id: int) -> None:
        msgs = batch.where(F.col("kind") == "msg").select("msg.*")
        msgs = msgs.withColumn("key", _key(F.col("recipient_id"), F.col("recipient_role")))
        msgs.write.mode("overwrite").parquet(f"{self.root}/messages/batch={batch_id}")
        raw = batch.where(F.col("kind") == "call").select("call.*")
        calls = checked_calls(distinct_calls(raw), self.t.sessions, self.t.employees)
        calls = calls.where(F.col("error_code").isNull()).select(
            "call_id", "ts", "fn", "actor_id", "actor_role", arg_long("id").alias("target"))
        calls = calls.withColumn("keys", F.array(_key(F.col("actor_id"), F.lit(None).cast("string")),
                                                 _key(F.lit(None).cast("bigint"), F.col("actor_role"))))
        calls.write.mode("overwrite").parquet(f"{self.root}/calls/batch={batch_id}")

        all_msgs = self.spark.read.parquet(f"{self.root}/messages").where(F.col("batch") <= batch_id)
        all_calls = self.spark.read.parquet(f"{self.root}/calls").where(F.col("batch") <= batch_id)
        touched = (msgs.select("key").union(calls.select(F.explode("keys").alias("key")))
                   .where(F.col("key").isNotNull()).distinct())
        key_msgs = all_msgs.join(touched, "key", "left_semi").dropDuplicates(["id"])
        key_calls = (all_calls.select("*", F.explode("keys").alias("key")).join(touched, "key", "left_semi")
                     .drop("key", "keys", "batch").dropDuplicates(["call_id"]))
        marks = first_marks(key_msgs.drop("batch"), key_calls)
        unread = key_msgs.where(~F.col("is_read")).join(marks, "id", "left_anti")
        counts = (touched.join(unread.groupBy("key").agg(F.count(F.lit(1)).alias("unread")), "key", "left")
                  .select("key", F.coalesce("unread", F.lit(0)).cast("long").alias("unread")))
        counts.write.mode("overwrite").parquet(f"{self.root}/counts/batch={batch_id}")

    def result(self) -> DataFrame:
        c = self.spark.read.parquet(f"{self.root}/counts")
        latest = Window.partitionBy("key").orderBy(F.col("batch").desc())
        c = c.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).select("key", "unread")
        e = self.t.employees.where(F.col("status") == "active").select(
            F.col("id").alias("employee_id"),
            _key(F.col("id"), F.lit(None).cast("string")).alias("_pk"),
            _key(F.lit(None).cast("bigint"), F.col("role")).alias("_rk"))
        p = c.select(F.col("key").alias("_pk"), F.col("unread").alias("_pu"))
        r = c.select(F.col("key").alias("_rk"), F.col("unread").alias("_ru"))
        x = e.join(p, "_pk", "left").join(r, "_rk", "left")
        return x.select("employee_id", (F.coalesce("_pu", F.lit(0)) + F.coalesce("_ru", F.lit(0))).cast("long")
                        .alias("unread"))


def run_unread_stream(spark: SparkSession, source, notifications_path: str, calls_path: str, root: str,
                      max_files: int | None = None) -> DataFrame:
    counter = UnreadCounter(spark, tables(spark, source), root)
    q = (events_stream(spark, notifications_path, calls_path, max_files).writeStream
         .foreachBatch(counter.process)
         .option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    return counter.result()


def stream_unread_counts(spark: SparkSession, source) -> DataFrame:
    """Both tables of ``source`` read as streams; each active employee's final unread count."""
    path = source.path if isinstance(source, Tables) else source
    return run_unread_stream(spark, source, table_path(path, "notifications"), table_path(path, "rpc_calls"),
                             scratch_path(spark, "stream-unread-counts"))
