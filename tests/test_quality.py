import pytest

from stitchwork.plans import quality
from stitchwork.sources.tables import Tables


def test_planted_violations_are_found(spark, sf001):
    t = Tables(spark, sf001)
    # Made-up bad rows for the test: a negative plan, an unknown stage, a duplicate id, an orphan.
    bad_batch = t.batches.limit(1).selectExpr("*").withColumn("planned_quantity", t.batches["planned_quantity"] * 0 - 5)
    tasks_first = t.tasks.limit(1)
    bad_task = tasks_first.withColumn("stage", tasks_first["stage"].substr(1, 0)).withColumn(
        "batch_id", tasks_first["batch_id"] * 0 + 42)
    planted = t.with_tables(batches=t.batches.unionByName(bad_batch), tasks=t.tasks.unionByName(bad_task))
    rows = {(r.table, r.rule) for r in quality.check_rows(spark, planted).collect()}
    assert ("batches", "planned_quantity:range") in rows
    assert ("tasks", "stage:enum") in rows
    uniq = {(r.table, r.column) for r in quality.check_unique(spark, planted).collect()}
    assert ("batches", "id") in uniq and ("tasks", "id") in uniq
    refs = {(r.table, r.column, r.ref) for r in quality.check_references(spark, planted).collect()}
    assert ("tasks", "batch_id", 42) in refs
    audit = {(r.kind, r.rule) for r in quality.data_quality_audit(spark, planted).collect()}
    assert {("row", "planned_quantity:range"), ("unique", "id:unique"), ("reference", "batch_id:reference")} <= audit


def test_audit_job_sets_bad_rows_aside(spark, odd, tmp_out):
    quality.run_audit(spark, odd, tmp_out)
    clean = spark.read.parquet(f"{tmp_out}/clean/work_records")
    assert clean.count() == clean.select("id").distinct().count()
    quarantined = spark.read.parquet(f"{tmp_out}/quarantine/work_records").count()
    total = Tables(spark, odd).work_records.count()
    assert clean.count() + quarantined == total
