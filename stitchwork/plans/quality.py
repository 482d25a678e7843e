"""Data quality: the schema's NOT NULL, enumeration, range, uniqueness and foreign-key rules,
checked over whole tables as set operations (one scan per table, anti joins for references)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.domains import (ADVANCE_STATUSES, BATCH_STAGES, BATCH_STATUSES, EMPLOYEE_STATUSES,
                                 EXPENSE_CATEGORIES, NOTIFICATION_TYPES, PAYMENT_TYPES, ROLES, TASK_STAGES,
                                 TASK_STATUSES)
from ..sources.schema import FACTORY_TABLES, REQUIRED, SCHEMAS
from ..sources.sinks import write_table
from ..sources.tables import tables

# Enumerated columns per table and their allowed values.
ENUMS: dict[str, dict[str, list[str]]] = {
    "employees": {"role": ROLES, "status": EMPLOYEE_STATUSES},
    "batches": {"current_stage": BATCH_STAGES, "status": BATCH_STATUSES},
    "tasks": {"stage": TASK_STAGES, "status": TASK_STATUSES},
    "work_records": {"stage": TASK_STAGES},
    "payments": {"type": PAYMENT_TYPES},
    "advance_requests": {"status": ADVANCE_STATUSES},
    "expenses": {"category": EXPENSE_CATEGORIES},
    "notifications": {"type": NOTIFICATION_TYPES, "recipient_role": ROLES},
}

# Range rules: (column, comparison, bound) that breaks the rule.
RANGES: dict[str, list[tuple[str, str, int]]] = {
    "batches": [("planned_quantity", "<=", 0), ("actual_quantity", "<", 0)],
    "tasks": [("planned_quantity", "<=", 0), ("completed_quantity", "<", 0), ("rate_per_unit", "<", 0)],
    "work_records": [("quantity", "<=", 0), ("rate_per_unit", "<", 0), ("total_amount", "<", 0)],
    "payments": [("amount", "<=", 0)],
    "advance_requests": [("amount", "<=", 0)],
    "expenses": [("amount", "<=", 0)],
}


def _breaks(col: str, op: str, bound: int) -> Column:
    return F.col(col) <= bound if op == "<=" else F.col(col) < bound


# The twenty foreign keys: (child table, column, parent table).
FOREIGN_KEYS = [
    ("sessions", "employee_id", "employees"), ("batches", "created_by", "employees"),
    ("tasks", "employee_id", "employees"), ("tasks", "assigned_by", "employees"),
    ("work_records", "employee_id", "employees"), ("work_records", "created_by", "employees"),
    ("payments", "employee_id", "employees"), ("payments", "created_by", "employees"),
    ("advance_requests", "employee_id", "employees"), ("advance_requests", "resolved_by", "employees"),
    ("expenses", "created_by", "employees"), ("notifications", "recipient_id", "employees"),
    ("tasks", "batch_id", "batches"), ("work_records", "batch_id", "batches"), ("payments", "batch_id", "batches"),
    ("expenses", "batch_id", "batches"), ("notifications", "related_batch_id", "batches"),
    ("work_records", "task_id", "tasks"), ("notifications", "related_task_id", "tasks"),
    ("notifications", "related_advance_request_id", "advance_requests"),
]


def key_column(table: str) -> str:
    return SCHEMAS[table].fieldNames()[0]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_violations(df: DataFrame, table: str) -> DataFrame:
    """(table, id, rule) for every NOT NULL, enumeration and range rule a row breaks."""
    rules = [F.when(F.col(c).isNull(), F.lit(f"{c}:not_null")) for c in REQUIRED[table]]
    rules += [F.when(~F.col(c).isin(*vals), F.lit(f"{c}:enum")) for c, vals in ENUMS.get(table, {}).items()]
    rules += [F.when(_breaks(c, op, b), F.lit(f"{c}:range")) for c, op, b in RANGES.get(table, [])]
    out = df.select(F.lit(table).alias("table"), F.col(key_column(table)).alias("id"),
                    F.explode(F.array_compact(F.array(*rules))).alias("rule"))
    return out


def check_rows(spark: SparkSession, source) -> DataFrame:
    """Every row breaking a not-null, enumeration or range rule, once per (table, id, rule)."""
    t = tables(spark, source)
    return _union([row_violations(t[name], name) for name in FACTORY_TABLES]).distinct()


def check_unique(spark: SparkSession, source) -> DataFrame:
    """Key values (and employee phones) held by more than one row, with their row count."""
    t = tables(spark, source)
    checks = [(name, key_column(name)) for name in FACTORY_TABLES] + [("employees", "phone")]
    frames = [t[name].where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
              .select(F.lit(name).alias("table"), F.lit(col).alias("column"), "value", "n")
              for name, col in checks]
    return _union(frames)


def reference_violations(t) -> DataFrame:
    """References without a row to point at: one anti join for each table that is pointed at."""
    frames = []
    for parent in dict.fromkeys(p for _, _, p in FOREIGN_KEYS):
        columns: dict[str, list[str]] = {}
        for child, col, to in FOREIGN_KEYS:
            if to == parent:
                columns.setdefault(child, []).append(col)
        refs = _union([t[child].select(
            F.lit(child).alias("table"), F.col(key_column(child)).alias("id"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("ref")) for c in cols])).alias("x"))
            for child, cols in columns.items()]).select("table", "x.column", "id", "x.ref").where(F.col("ref").isNotNull())
        known = t[parent].select(F.col(key_column(parent)).alias("_pk"))
        frames.append(refs.join(known, refs["ref"] == known["_pk"], "left_anti"))
    return _union(frames).distinct()


def check_references(spark: SparkSession, source) -> DataFrame:
    """References to rows that do not exist, over the twenty foreign keys; nulls pass."""
    return reference_violations(tables(spark, source))


def audit_violations(t) -> DataFrame:
    """All row, uniqueness and reference violations as (table, id, rule, kind)."""
    rows = _union([row_violations(t[name], name) for name in FACTORY_TABLES]).withColumn("kind", F.lit("row"))
    uniq = []
    for name in FACTORY_TABLES:
        key = key_column(name)
        dup = (t[name].where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1))
        uniq.append(dup.select(F.lit(name).alias("table"), F.col(key).alias("id"), F.lit(f"{key}:unique").alias("rule")))
    emp = t.employees.where(F.col("phone").isNotNull())
    phones = emp.groupBy(F.col("phone").alias("_ph")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    uniq.append(emp.join(phones, emp["phone"] == phones["_ph"], "left_semi").select(
        F.lit("employees").alias("table"), F.col("id"), F.lit("phone:unique").alias("rule")))
    uniq = _union(uniq).withColumn("kind", F.lit("unique"))
    refs = reference_violations(t).select("table", "id", F.concat(F.col("column"), F.lit(":reference")).alias("rule"),
                                          F.lit("reference").alias("kind"))
    return rows.unionByName(uniq).unionByName(refs).distinct()


def data_quality_audit(spark: SparkSession, source) -> DataFrame:
    """Every row, uniqueness and reference violation of the nine tables in one list."""
    return audit_violations(tables(spark, source))


def run_audit(spark: SparkSession, source, out_dir: str) -> DataFrame:
    """The nightly audit job, writing to a new folder.

    ``out_dir/violations`` holds the list, ``out_dir/quarantine/<table>`` every row whose id has a
    violation of any kind, and ``out_dir/clean/<table>`` the remaining rows.
    """
    t = tables(spark, source)
    stored = write_table(audit_violations(t), f"{out_dir}/violations")
    for name in FACTORY_TABLES:
        bad = stored.where(F.col("table") == name).select(F.col("id").alias("_bad")).distinct()
        for folder, how in (("quarantine", "left_semi"), ("clean", "left_anti")):
            t[name].join(bad, t[name][key_column(name)].eqNullSafe(bad["_bad"]), how).write.parquet(f"{out_dir}/{folder}/{name}")
    return stored
