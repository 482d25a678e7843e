"""Batch costing: fabric, batch expenses and booked labour against revenue.

    total_cost = stored fabric_cost + batch expenses + batch ledger total
    unit_cost = total_cost / qty, revenue = sale_price * qty, profit = revenue - total_cost,
    margin = profit / revenue * 100

``qty`` is the actual quantity unless it is missing or 0, else the plan. Overhead expenses (no
batch) are never allocated, and payments never enter cost. Each fact is reduced to one row per
batch before the join, so nothing fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.domains import OPEN_TASK_STATUSES
from ..functions.money import fabric_costs, ratio, sum_or_zero, total, zero
from ..operators.ledger import distinct_ledger
from ..sources.tables import tables


def fabric_cost(spark: SparkSession, source) -> DataFrame:
    """Each batch's fabric cost recomputed from quantity, USD price and exchange rate."""
    b = tables(spark, source).batches
    usd, som = fabric_costs(F.col("fabric_quantity"), F.col("fabric_price_usd"), F.col("usd_rate"))
    return b.select("id", usd.alias("fabric_cost_usd"), som.alias("fabric_cost"))


def costing_quantity(actual: str = "actual_quantity", planned: str = "planned_quantity"):
    """The quantity costs are spread over: actual unless null or 0, else the plan."""
    return F.when(F.col(actual).isNotNull() & (F.col(actual) != 0), F.col(actual)).otherwise(F.col(planned))


def batch_cost_of(batches: DataFrame, expenses: DataFrame, work_records: DataFrame) -> DataFrame:
    exp = (expenses.where(F.col("batch_id").isNotNull())
           .groupBy(F.col("batch_id").alias("_e")).agg(F.sum(total("amount")).alias("expense_total")))
    work = (distinct_ledger(work_records.select("id", "batch_id", "total_amount"))
            .groupBy(F.col("batch_id").alias("_w")).agg(F.sum(total("total_amount")).alias("work_total")))
    b = batches.select(F.col("id").alias("batch_id"), "fabric_cost", "fabric_cost_usd",
                       "sale_price_per_unit", costing_quantity().alias("qty"))
    out = (b.join(exp, b["batch_id"] == exp["_e"], "left")
           .join(work, b["batch_id"] == work["_w"], "left"))
    out = out.withColumns({
        "expense_total": F.coalesce(F.col("expense_total"), zero()),
        "work_total": F.coalesce(F.col("work_total"), zero()),
    })
    out = out.withColumn("total_cost", total(F.coalesce(total("fabric_cost"), zero())
                                              + F.col("expense_total") + F.col("work_total")))
    has_qty = F.col("qty") > 0
    out = out.withColumns({
        "unit_cost": F.when(has_qty, ratio(F.col("total_cost"), F.col("qty"))),
        "unit_fabric_usd": F.when(has_qty, ratio(F.coalesce(F.col("fabric_cost_usd"), F.lit(0)), F.col("qty"))),
        "revenue": total(F.col("sale_price_per_unit") * F.col("qty")),
    })
    out = out.withColumn("profit", total(F.col("revenue") - F.col("total_cost")))
    out = out.withColumn("margin", F.when(F.col("revenue") > 0,
                                          ratio(F.col("profit") * 100, F.col("revenue"))))
    return out.select("batch_id", "qty", "expense_total", "work_total", "total_cost", "unit_cost",
                      "unit_fabric_usd", "revenue", "profit", "margin")


def batch_cost(spark: SparkSession, source) -> DataFrame:
    """Per batch: expense and labour totals, total and unit cost, revenue, profit and margin."""
    t = tables(spark, source)
    return batch_cost_of(t.batches, t.expenses, t.work_records)


def batch_forecast(spark: SparkSession, source) -> DataFrame:
    """What each running batch will cost and earn once its open tasks are finished: the cost so far, plus
    the missing pieces of pending and started tasks at their current rates."""
    t = tables(spark, source)
    missing = (F.col("planned_quantity").cast("long") - F.col("completed_quantity"))
    todo = (t.tasks.where(F.col("status").isin(*OPEN_TASK_STATUSES) & (missing > 0))
            .groupBy("batch_id").agg(F.sum(missing).alias("open_pieces"), F.sum(total(missing.cast("decimal(20,0)") * F.col("rate_per_unit"))).alias("open_pay")))
    running = t.batches.where(F.col("status").isin("active", "paused"))
    out = batch_cost_of(running, t.expenses, t.work_records).join(todo, "batch_id", "left")
    out = out.withColumn("open_pay", total(F.coalesce("open_pay", zero())))
    out = out.withColumn("forecast_cost", total(F.col("total_cost") + F.col("open_pay")))
    return out.select("batch_id", "total_cost", F.coalesce("open_pieces", F.lit(0).cast("long")).alias("open_pieces"), "open_pay", "forecast_cost",
                      "revenue", total(F.col("revenue") - F.col("forecast_cost")).alias("forecast_profit"))


def monthly_results(spark: SparkSession, source) -> DataFrame:
    """The factory's result by month: revenue and cost of the batches completed in it, less the
    overhead that no batch carries."""
    t = tables(spark, source)
    none, nobody = zero(), F.lit(0).cast("long")
    done = t.batches.where(F.col("completed_at").isNotNull()).select(
        F.col("id").alias("batch_id"), F.trunc("completed_at", "month").alias("month"))
    batches = (batch_cost(spark, t).join(done, "batch_id")
               .groupBy("month").agg(F.count(F.lit(1)).alias("batches"), F.count_if(F.col("revenue").isNull()).alias("unpriced"),
                                     sum_or_zero(F.col("revenue")).alias("revenue"), sum_or_zero(F.col("total_cost")).alias("cost"))
               .withColumn("overhead", none))
    overhead = (t.expenses.where(F.col("batch_id").isNull()).groupBy(F.trunc("date", "month").alias("month"))
                .agg(sum_or_zero(total("amount")).alias("overhead"))
                .select("month", nobody.alias("batches"), nobody.alias("unpriced"), none.alias("revenue"), none.alias("cost"), "overhead"))
    out = batches.unionByName(overhead).groupBy("month").agg(
        F.sum("batches").alias("batches"), F.sum("unpriced").alias("unpriced"),
        *[sum_or_zero(F.col(c)).alias(c) for c in ["revenue", "cost", "overhead"]])
    return out.withColumn("result", total(F.col("revenue") - F.col("cost") - F.col("overhead")))


# Columns that only the current batch layout has.
_NEW_LAYOUT_ONLY = ["fabric_unit", "fabric_price_usd", "usd_rate", "fabric_cost_usd"]


def migrate_batches(batches: DataFrame) -> DataFrame:
    """Bring batch rows in the old layout (``fabric_meters``, no unit or USD columns) to the
    current one. Rows already in the current layout are returned unchanged, so the job is
    idempotent. A stored som cost is kept, never recomputed."""
    if "fabric_meters" not in batches.columns:
        return batches
    out = batches.withColumnRenamed("fabric_meters", "fabric_quantity")
    out = out.withColumn("fabric_quantity", F.col("fabric_quantity").cast("decimal(12,2)"))
    additions = {
        "fabric_unit": F.lit("meter"),
        "fabric_price_usd": F.lit(None).cast("decimal(14,2)"),
        "usd_rate": F.lit(None).cast("decimal(14,4)"),
        "fabric_cost_usd": F.lit(0).cast("decimal(14,2)"),
    }
    return out.withColumns({c: v for c, v in additions.items() if c not in out.columns})
