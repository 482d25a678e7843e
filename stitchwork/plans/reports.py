"""Lists and dashboard figures the factory's staff read.

Lists carry a ``pos`` column instead of relying on row order, so they can be written anywhere
and read back in order. Top-k lists are computed as Spark's ordered take (a per-partition top-k
merged once), then joined to their names, so the join only sees k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.domains import ROLES, is_live, position
from ..functions.money import sum_or_zero, total
from ..functions.text import ru_number, day_month_time, day_month_year
from ..operators.ledger import distinct_ledger
from ..operators.numbering import initials, newest_first, number_rows
from ..sources.tables import tables
from .payroll import money_totals

LIST_EMPLOYEE_COLUMNS = ["id", "full_name", "phone", "role", "status", "lang", "locked_until", "created_at",
                         "dismissed_at"]


def list_employees(spark: SparkSession, source, status: str | None = None, role: str | None = None) -> DataFrame:
    """Staff list without secret fields, optionally filtered by exact status and role, by name."""
    e = tables(spark, source).employees
    if status is not None:
        e = e.where(F.col("status") == status)
    if role is not None:
        e = e.where(F.col("role") == role)
    e = number_rows(e.select(*LIST_EMPLOYEE_COLUMNS), [F.col("full_name").asc_nulls_first(), F.col("id").asc()], part=initials("full_name"))
    return e.select(*LIST_EMPLOYEE_COLUMNS, "pos")


def list_assignees(spark: SparkSession, source) -> DataFrame:
    """Active employees a manager can assign work to, by name."""
    e = tables(spark, source).employees.where(F.col("status") == "active").select("id", "full_name", "role")
    return number_rows(e, [F.col("full_name").asc_nulls_first(), F.col("id").asc()], part=initials("full_name"))


LIST_BATCH_COLUMNS = ["id", "name", "client_name", "product_type", "current_stage", "status", "planned_quantity",
                      "actual_quantity", "created_by", "created_at"]


def list_batches(spark: SparkSession, source, archived: bool = False) -> DataFrame:
    """Live batches, or with ``archived`` the archived and cancelled ones; newest first."""
    b = tables(spark, source).batches
    b = b.where(~is_live() if archived else is_live()).select(*LIST_BATCH_COLUMNS)
    return number_rows(b, [F.col("created_at").desc_nulls_last(), F.col("id").asc()], part=newest_first("created_at"))


def list_advance_requests(spark: SparkSession, source) -> DataFrame:
    """Advance requests with requester names; pending first, then newest."""
    t = tables(spark, source)
    names = t.employees.select(F.col("id").alias("_eid"), F.col("full_name").alias("employee_name"))
    a = t.advance_requests.join(names, F.col("employee_id") == F.col("_eid"), "inner")
    a = a.withColumn("_rank", F.when(F.col("status") == "pending", 0).otherwise(1))
    a = number_rows(a, [F.col("_rank").asc(), F.col("created_at").desc_nulls_last(), F.col("id").asc()], part=F.struct("_rank", newest_first("created_at")))
    return a.select("id", "employee_id", "employee_name", "amount", "comment", "status", "admin_comment",
                    "created_at", "resolved_at", "pos")


def _filtered_expenses(e: DataFrame, category: str | None, batch_id: int | None) -> DataFrame:
    if category is not None:
        e = e.where(F.col("category") == category)
    if batch_id is not None:
        e = e.where(F.col("batch_id") == F.lit(batch_id).cast("bigint"))
    return e


def my_advance_requests(spark: SparkSession, source) -> DataFrame:
    """Each employee's own advance requests with the admin's answer, newest first."""
    out = number_rows(tables(spark, source).advance_requests, [F.col("created_at").desc_nulls_last(), F.col("id").asc()],
                      part=newest_first("created_at"), by=["employee_id"])
    return out.select("employee_id", "id", "amount", "comment", "status", "admin_comment", "created_at", "resolved_at", "pos")


def list_expenses(spark: SparkSession, source, category: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Expenses with batch names (overhead kept), optionally filtered; newest date first."""
    t = tables(spark, source)
    e = _filtered_expenses(t.expenses, category, batch_id)
    names = t.batches.select(F.col("id").alias("_bid"), F.col("name").alias("batch_name"))
    e = e.join(names, F.col("batch_id") == F.col("_bid"), "left")
    e = number_rows(e, [F.col("date").desc_nulls_last(), F.col("created_at").desc_nulls_last(), F.col("id").asc()], part=newest_first("date"))
    return e.select("id", "batch_id", "batch_name", "category", "amount", "description", "date", "created_at", "pos")


def expense_total(spark: SparkSession, source, category: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Exact total and count of the expenses the list shows for the same filters."""
    e = _filtered_expenses(tables(spark, source).expenses, category, batch_id)
    return e.agg(sum_or_zero(total("amount")).alias("total"), F.count(F.lit(1)).alias("n"))


def batch_counts(spark: SparkSession, source) -> DataFrame:
    """Live, active and completed batch counts in one scan."""
    b = tables(spark, source).batches
    return b.agg(F.count_if(is_live()).alias("live"), F.count_if(F.col("status") == "active").alias("active"),
                 F.count_if(F.col("status") == "completed").alias("completed"))


def batches_by_stage(spark: SparkSession, source) -> DataFrame:
    """Live batches per current stage; stages without one have no row."""
    b = tables(spark, source).batches.where(is_live())
    return b.groupBy(F.col("current_stage").alias("stage")).agg(F.count(F.lit(1)).alias("n"))


def staff_by_role(spark: SparkSession, source) -> DataFrame:
    """Active headcount per role with the role's place in role order."""
    e = tables(spark, source).employees.where(F.col("status") == "active")
    return e.groupBy("role").agg(F.count(F.lit(1)).alias("n")).select(
        "role", position("role", ROLES).alias("role_pos"), "n")


def _numbered_top(df: DataFrame, order, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    # k rows at most: a single-partition window over them is bounded by k.
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_batches(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """The k newest live batches."""
    b = tables(spark, source).batches.where(is_live()).select(
        "id", "name", "current_stage", "status", "planned_quantity", "created_at")
    top = _numbered_top(b, [F.col("created_at").desc_nulls_last(), F.col("id").asc()], k)
    return top.select("pos", "id", "name", "current_stage", "status", "planned_quantity")


def _since_newest(work_records: DataFrame, k: int) -> DataFrame:
    """The ledger from a time on that leaves at least the k newest ids in it.

    Finding that time takes only the k newest rows of each partition, and the scan then skips
    whatever is older. Where copies fill the newest rows, the search goes on without their ids.
    """
    found = {}
    dated = work_records.where(F.col("created_at").isNotNull()).select("id", "created_at")
    while len(found) < k:
        newest = (dated.where(~F.col("id").isin(list(found))).orderBy(F.col("created_at").desc(), "id").limit(k)
                  .select("id", F.unix_micros("created_at")).collect())
        if not newest:
            return work_records
        found.update(map(tuple, newest))
    return work_records.where(F.col("created_at") >= F.timestamp_micros(F.lit(min(found.values()))))


def recent_work(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """The k newest distinct ledger rows, then those whose worker and batch exist, with names."""
    t = tables(spark, source)
    led = distinct_ledger(_since_newest(t.work_records, k).select(
        "id", "employee_id", "batch_id", "quantity", "total_amount", "created_at"))
    top = _numbered_top(led, [F.col("created_at").desc_nulls_last(), F.col("id").asc()], k)
    emp = t.employees.select(F.col("id").alias("_eid"), F.col("full_name").alias("employee_name"))
    bat = t.batches.select(F.col("id").alias("_bid"), F.col("name").alias("batch_name"))
    out = top.join(emp, top["employee_id"] == emp["_eid"], "inner").join(bat, top["batch_id"] == bat["_bid"], "inner")
    return out.select("pos", "id", "employee_name", "batch_name", "quantity", "total_amount", "created_at")


def recent_advances(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """The k newest pending advance requests, then those whose requester exists, with names."""
    t = tables(spark, source)
    a = t.advance_requests.where(F.col("status") == "pending").select(
        "id", "employee_id", "amount", "status", "created_at")
    top = _numbered_top(a, [F.col("created_at").desc_nulls_last(), F.col("id").asc()], k)
    emp = t.employees.select(F.col("id").alias("_eid"), F.col("full_name").alias("employee_name"))
    out = top.join(emp, top["employee_id"] == emp["_eid"], "inner")
    return out.select("pos", "id", "employee_name", "amount", "status", "created_at")


def _as_list(df: DataFrame, fields: list[str], name: str, sort_key: str = "pos") -> DataFrame:
    """A bounded frame (top-k or per-stage counts) folded into one row holding a sorted list."""
    item = F.struct(F.col(sort_key).alias("_k"), F.struct(*fields).alias("v"))
    return df.agg(F.transform(F.sort_array(F.collect_list(item)), lambda e: e["v"]).alias(name))


def dashboard(spark: SparkSession, source) -> DataFrame:
    """The admin dashboard in one row. Every part is a one-row aggregate or a k-row list."""
    t = tables(spark, source)
    counts = batch_counts(spark, t).select(F.col("live").alias("total_batches"),
                                            F.col("active").alias("active_batches"),
                                            F.col("completed").alias("completed_batches"))
    stages = batches_by_stage(spark, t).agg(
        F.coalesce(F.map_from_entries(F.collect_list(F.struct("stage", "n"))),
                   F.create_map().cast("map<string,bigint>")).alias("by_stage"))
    money = money_totals(spark, t)
    rb = _as_list(recent_batches(spark, t), ["id", "name", "current_stage", "status", "planned_quantity"],
                  "recent_batches")
    rw = _as_list(recent_work(spark, t), ["id", "employee_name", "batch_name", "quantity", "total_amount",
                                          "created_at"], "recent_work")
    ra = _as_list(recent_advances(spark, t), ["id", "employee_name", "amount", "status", "created_at"],
                  "recent_advances")
    staff = staff_by_role(spark, t).select("role", "role_pos", F.col("n").alias("count"))
    es = _as_list(staff, ["role", "count"], "employees_summary", sort_key="role_pos")
    out = counts.crossJoin(stages).crossJoin(money).crossJoin(rb).crossJoin(rw).crossJoin(ra).crossJoin(es)
    return out.select("total_batches", "active_batches", "completed_batches", "by_stage", "total_expenses",
                      "total_accrued", "total_balance", "recent_batches", "recent_work", "recent_advances",
                      "employees_summary")


def localize_report(spark: SparkSession, source) -> DataFrame:
    """The payment history rendered in each payee's language.

    Payment types become labels (the payee's language, else Russian, else the key); amounts are
    written Russian-style; dates as day.month.year. The label list is a fixed lookup table.
    """
    t = tables(spark, source)
    labels = t.ui_labels.groupBy("lang", "key").agg(F.min("label").alias("label"))
    exact = F.broadcast(labels.select(F.col("lang").alias("_ll"), F.col("key").alias("_lk"), "label"))
    ru = F.broadcast(labels.where(F.col("lang") == "ru").select(F.col("key").alias("_rk"),
                                                                 F.col("label").alias("_ru")))
    emp = t.employees.select(F.col("id").alias("_eid"), F.col("lang"))
    p = t.payments.join(emp, F.col("employee_id") == F.col("_eid"), "left")
    p = p.withColumn("_key", F.concat(F.lit("payment_type."), F.col("type")))
    p = (p.join(exact, (F.col("lang") == F.col("_ll")) & (F.col("_key") == F.col("_lk")), "left")
         .join(ru, F.col("_key") == F.col("_rk"), "left"))
    return p.select(
        "id", "lang", F.coalesce("label", "_ru", "_key").alias("type_label"),
        ru_number(F.col("amount")).alias("amount_text"),
        day_month_year(F.col("date")).alias("date_text"),
        day_month_time(F.col("created_at")).alias("created_text"))
