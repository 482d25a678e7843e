import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stitchwork.functions.money import fabric_costs
from stitchwork.functions.text import ru_number
from stitchwork.plans import costing, production
from stitchwork.sources.tables import Tables


def test_fabric_cost_uses_unrounded_usd_product(spark):
    df = spark.createDataFrame([(Decimal("10.55"), Decimal("1.25"), Decimal("89.1234"))],
                               "q decimal(12,2), p decimal(14,2), r decimal(14,4)")
    usd, som = fabric_costs(F.col("q"), F.col("p"), F.col("r"))
    row = df.select(usd.alias("usd"), som.alias("som")).first()
    assert row.usd == Decimal("13.19") and row.som == Decimal("1175.31")


def test_percent_done_is_exact_half_up(spark):
    tk = spark.createDataFrame([(1, 200, 57, "in_progress", Decimal("1.00")), (2, 0, 0, "pending", Decimal("1.00"))],
                               "id bigint, planned_quantity int, completed_quantity int, status string, "
                               "rate_per_unit decimal(14,2)")
    got = {r.id: r.percent_done for r in production.task_progress(spark, Tables(spark, None, {"tasks": tk})).collect()}
    assert got == {1: 29, 2: None}


def test_russian_number_format(spark):
    df = spark.createDataFrame([(Decimal("1234567.50"),), (Decimal("100.00"),), (None,), (Decimal("0.05"),)],
                               "a decimal(14,2)")
    got = [r.t for r in df.select(ru_number(F.col("a")).alias("t")).collect()]
    assert got == ["1 234 567,5", "100", "0", "0,05"]


def _golden_batch(spark, actual, plan, price):
    b = spark.createDataFrame(
        [(1, Decimal("44500.00"), Decimal("500.00"), plan, actual, price)],
        "id bigint, fabric_cost decimal(14,2), fabric_cost_usd decimal(14,2), planned_quantity int, "
        "actual_quantity int, sale_price_per_unit decimal(14,2)")
    e = spark.createDataFrame([(10, 1, Decimal("8000.00")), (11, None, Decimal("45000.00"))],
                              "id bigint, batch_id bigint, amount decimal(14,2)")
    w = spark.createDataFrame([(20, 1, Decimal("3000.00")), (21, 1, Decimal("2100.00")), (21, 1, Decimal("2100.00"))],
                              "id bigint, batch_id bigint, total_amount decimal(16,2)")
    return costing.batch_cost(spark, Tables(spark, None, {"batches": b, "expenses": e, "work_records": w})).first()


def test_batch_cost_golden(spark):
    r = _golden_batch(spark, 0, 500, Decimal("350.00"))
    assert (r.qty, r.total_cost, r.unit_cost, r.revenue, r.profit, r.margin) == (
        500, Decimal("57600.00"), Decimal("115.200000"), Decimal("175000.00"), Decimal("117400.00"),
        Decimal("67.085714"))
    r = _golden_batch(spark, None, None, Decimal("350.00"))
    assert r.unit_cost is None and r.revenue is None and r.margin is None
    r = _golden_batch(spark, None, 500, Decimal("0.00"))
    assert r.revenue == Decimal("0.00") and r.margin is None and r.profit == Decimal("-57600.00")


def test_fabric_cost_rounds_once(spark):
    from stitchwork.functions.money import fabric_costs

    usd, som = fabric_costs(F.lit("100.07").cast("decimal(12,2)"), F.lit("0.01").cast("decimal(14,2)"), F.lit("81.4280").cast("decimal(14,4)"))
    assert [str(x) for x in spark.range(1).select(usd, som).first()] == ["1.00", "81.48"]
