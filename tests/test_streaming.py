import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from stitchwork.plans.commands.tasks import submit_work
from stitchwork.sources.tables import Tables
from stitchwork.streaming.submit_work import WorkBooking, run_stream_booking


def _deliver(df, folder, name):
    out = f"{folder}/{name}"
    df.coalesce(1).write.parquet(out)
    for f in os.listdir(out):
        if f.endswith(".parquet"):
            os.link(f"{out}/{f}", f"{folder}/inbox/{name}-{f}")


def test_stream_booking_equals_batch_with_late_and_repeated_calls_across_restart(spark, odd):
    t = Tables(spark, odd)
    calls = t.rpc_calls.where(F.col("fn") == "submit_work")
    mid = calls.agg(F.percentile_approx(F.unix_seconds("ts"), 0.5)).first()[0]
    t1 = dt.datetime.fromtimestamp(mid, dt.timezone.utc).replace(tzinfo=None)
    t2 = t1 + dt.timedelta(days=1)
    late = (F.col("ts") >= F.lit(t1 - dt.timedelta(days=2))) & (F.col("ts") < F.lit(t1))
    folder = tempfile.mkdtemp(prefix="calls-")
    os.makedirs(f"{folder}/inbox")
    root = tempfile.mkdtemp(prefix="booking-")
    # Some calls come weeks late and take the place of later ones that were accepted before.
    weeks = (F.col("ts") < F.lit(t1)) & (F.col("call_id") % 3 == 0)
    # Calls up to two days late arrive with the next file; some calls are delivered again later.
    _deliver(calls.where((F.col("ts") < F.lit(t1)) & ~late & ~weeks), folder, "a")
    _deliver(calls.where((late & ~weeks) | ((F.col("ts") >= F.lit(t1)) & (F.col("ts") < F.lit(t2)))), folder, "b")
    run_stream_booking(spark, t, f"{folder}/inbox", root, max_files=1)
    again = calls.where((F.col("ts") >= F.lit(t1)) & (F.col("ts") < F.lit(t2)) & (F.col("call_id") % 5 == 0))
    _deliver(calls.where((F.col("ts") >= F.lit(t2)) | weeks).unionByName(again), folder, "c")
    out = run_stream_booking(spark, t, f"{folder}/inbox", root, max_files=1)
    cols = ["call_id", "error_code", "done_after", "total_amount"]
    got = {tuple(r) for r in out.select(*cols).collect()}
    want = {tuple(r) for r in submit_work(spark, t).select(*cols).collect()}
    assert got == want
    ledger = [tuple(r) for r in WorkBooking(spark, t, root).ledger().select("id", "total_amount").collect()]
    assert sorted(ledger) == sorted((r[0], r[3]) for r in want if r[1] is None)
