"""Work booking from the gateway log read as a stream.

Each micro-batch (``foreachBatch``) adds its submit_work calls, with the task they name, to a
call history kept as a table in the checkpoint folder, then re-books only the tasks the batch
touched from their whole history, with the same per-task ordered fold as the batch job. A call
that arrives late or is delivered again therefore lands in its (ts, call_id) place, and the
latest outcome of every call equals the batch booking over the same calls.

Every write is a whole folder named by the micro-batch id, so a batch replayed after a restart
overwrites its own output and nothing is booked twice. The ledger follows from the latest outcomes,
so a late call that takes the capacity of an earlier accepted one also takes its pay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.commands.tasks import booked_work, submit_work_outcomes
from ..session import scratch_path
from ..sources.schema import SCHEMAS
from ..sources.sinks import write_table
from ..sources.tables import Tables, read_stream, table_path, tables


def read_calls_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The gateway log as a stream, with its declared schema, in file order."""
    return read_stream(spark, path, "rpc_calls", max_files)


class WorkBooking:
    """State and outputs of one streaming booking, all under ``root``."""

    def __init__(self, spark: SparkSession, opening: Tables, root: str):
        self.spark = spark
        self.t = opening
        self.root = root

    def history(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/history")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        calls = batch.where(F.col("fn") == "submit_work").withColumn(
            "task_id", F.expr("try_cast(from_json(args, 'map<string,string>')['task_id'] AS BIGINT)"))
        calls.write.mode("overwrite").parquet(f"{self.root}/history/batch={batch_id}")
        hist = self.history().where(F.col("batch") <= batch_id)
        # Calls that name no task depend on no other call, so their history isn't needed.
        touched = calls.select("task_id").where("task_id is not null").distinct()
        relevant = hist.join(touched, "task_id", "left_semi").unionByName(
            calls.where("task_id is null").withColumn("batch", F.lit(batch_id)))
        raw = relevant.select(*SCHEMAS["rpc_calls"].fieldNames())
        outcomes = submit_work_outcomes(self.spark, self.t.with_tables(rpc_calls=raw))
        outcomes.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{self.root}/outcomes/batch={batch_id}")

    def outcomes(self) -> DataFrame:
        o = self.spark.read.parquet(f"{self.root}/outcomes")
        latest = Window.partitionBy("call_id").orderBy(F.col("batch").desc())
        return (o.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
                .drop("_r", "batch"))

    def ledger(self) -> DataFrame:
        """The ledger rows of all accepted calls so far."""
        return booked_work(self.outcomes(), self.t.tasks)


def run_stream_booking(spark: SparkSession, source, calls_path: str, root: str,
                       max_files: int | None = None) -> DataFrame:
    """Run the booking stream over everything available at ``calls_path`` and return the
    outcome of every call. Restarting with the same ``root`` resumes from its checkpoint."""
    booking = WorkBooking(spark, tables(spark, source), root)
    q = (read_calls_stream(spark, calls_path, max_files).writeStream
         .foreachBatch(booking.process)
         .option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    return booking.outcomes()


def stream_submit_work(spark: SparkSession, source) -> DataFrame:
    """Stream the gateway log of ``source`` through the booking; one outcome per call.
    The booked rows are written as a table beside the stream's state."""
    root = scratch_path(spark, "stream-submit-work")
    path = source.path if isinstance(source, Tables) else source
    out = run_stream_booking(spark, source, table_path(path, "rpc_calls"), root)
    write_table(WorkBooking(spark, tables(spark, source), root).ledger(), f"{root}/work_records_added")
    return out.select("call_id", "ts", "actor_id", "task_id", "quantity", "error_code", "done_after", "total_amount")
