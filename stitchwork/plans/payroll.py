"""Payroll: what each employee earned on the ledger, what they were paid, and what is owed.

Pay comes only from the append-only work ledger (``work_records``); payments of type salary or
advance are cash paid out; bonuses raise and penalties lower the balance:

    balance = accrued + bonus - penalty - paid

Every fact is aggregated to one row per employee before it meets the employee dimension, so no
join multiplies a sum, and each aggregate is partial (map-side) so a hot account costs no more
than any other in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import sum_or_zero, total, zero
from ..operators.ledger import distinct_ledger
from ..operators.numbering import initials, newest_first, number_rows, oldest_first
from ..operators.running import running_total
from ..sources.tables import tables

BALANCE_COLUMNS = ["accrued", "paid", "bonus", "penalty", "balance"]

# Employees without their secret fields, as other staff see them.
PUBLIC_COLUMNS = ["id", "full_name", "phone", "role", "status", "lang", "locked_until",
                  "created_at", "updated_at", "dismissed_at"]


def employee_public(spark: SparkSession, source) -> DataFrame:
    """Every employee row without ``pin_hash`` and ``failed_attempts``."""
    return tables(spark, source).employees.select(*PUBLIC_COLUMNS)


def accrued_by_employee(work_records: DataFrame) -> DataFrame:
    """Ledger total per employee id, each ledger id counted once."""
    led = distinct_ledger(work_records.select("id", "employee_id", "total_amount"))
    return led.groupBy("employee_id").agg(F.sum(total("total_amount")).alias("accrued"))


def payments_by_employee(payments: DataFrame) -> DataFrame:
    """Cash paid (salary, advance), bonuses and penalties per employee, in one pass."""
    amount = total("amount")
    kind = F.col("type")
    return payments.groupBy("employee_id").agg(
        F.sum(F.when(kind.isin("salary", "advance"), amount)).alias("paid"),
        F.sum(F.when(kind == "bonus", amount)).alias("bonus"),
        F.sum(F.when(kind == "penalty", amount)).alias("penalty"),
    )


def with_balances(employees: DataFrame, work_records: DataFrame, payments: DataFrame,
                  key: str = "id") -> DataFrame:
    """``employees`` with the five balance figures added; idle staff get zeros."""
    acc = accrued_by_employee(work_records).withColumnRenamed("employee_id", "_acc_id")
    pay = payments_by_employee(payments).withColumnRenamed("employee_id", "_pay_id")
    out = (employees
           .join(acc, employees[key] == acc["_acc_id"], "left")
           .join(pay, employees[key] == pay["_pay_id"], "left")
           .drop("_acc_id", "_pay_id"))
    out = out.withColumns({c: F.coalesce(F.col(c), zero()) for c in ["accrued", "paid", "bonus", "penalty"]})
    return out.withColumn("balance", total(F.col("accrued") + F.col("bonus") - F.col("penalty") - F.col("paid")))


def salary_summary(spark: SparkSession, source) -> DataFrame:
    """Per employee (dismissed included): accrued, paid, bonus, penalty and balance."""
    t = tables(spark, source)
    emp = t.employees.select(F.col("id").alias("employee_id"))
    return with_balances(emp, t.work_records, t.payments, key="employee_id").select("employee_id", *BALANCE_COLUMNS)


def list_salaries(spark: SparkSession, source) -> DataFrame:
    """Active employees' public details with balances, numbered by name (code-point order)."""
    t = tables(spark, source)
    emp = (t.employees.where(F.col("status") == "active")
           .select(F.col("id").alias("employee_id"), "full_name", "phone", "role"))
    out = with_balances(emp, t.work_records, t.payments, key="employee_id")
    out = number_rows(out, [F.col("full_name").asc_nulls_first(), F.col("employee_id").asc()], part=initials("full_name"))
    return out.select("employee_id", "full_name", "phone", "role", *BALANCE_COLUMNS, "pos")


def payroll_balances(spark: SparkSession, source) -> DataFrame:
    """The rows of ``salary_summary`` with each employee's status."""
    t = tables(spark, source)
    emp = t.employees.select(F.col("id").alias("employee_id"), "status")
    return with_balances(emp, t.work_records, t.payments, key="employee_id").select(
        "employee_id", "status", *BALANCE_COLUMNS)


def money_totals(spark: SparkSession, source) -> DataFrame:
    """All expenses, all accrued pay (anyone's), and the balance still owed to active staff.

    Ledger, payments and staff are stacked and summed per employee, so ledger copies are removed
    once for both figures and nothing is joined.
    """
    t = tables(spark, source)
    expenses = t.expenses.agg(sum_or_zero(total("amount")).alias("total_expenses"))
    entry = lambda accrued, owed, active: ["employee_id", accrued.alias("accrued"), owed.alias("owed"), active.alias("active")]
    amount, kind = total("amount"), F.col("type")
    ledger = distinct_ledger(t.work_records.select("id", "employee_id", "total_amount"))
    paid = t.payments.where(kind.isin("salary", "advance", "penalty", "bonus"))
    staff = t.employees.where(F.col("status") == "active").withColumnRenamed("id", "employee_id")
    entries = (ledger.select(*entry(total("total_amount"), total("total_amount"), F.lit(False)))
               .unionByName(paid.select(*entry(zero(), total(F.when(kind == "bonus", amount).otherwise(-amount)), F.lit(False))))
               .unionByName(staff.select(*entry(zero(), zero(), F.lit(True)))))
    people = entries.groupBy("employee_id").agg(
        F.sum("accrued").alias("accrued"), F.sum("owed").alias("owed"), F.bool_or("active").alias("active"))
    pay = people.agg(sum_or_zero(F.col("accrued")).alias("total_accrued"),
                     sum_or_zero(F.when(F.col("active"), F.col("owed"))).alias("total_balance"))
    # Two one-row aggregates; the cross join of single rows is constant size.
    return expenses.crossJoin(pay)


def pay_arrears(spark: SparkSession, source) -> DataFrame:
    """Booked work that is not paid for yet, payouts settling an employee's oldest work first.

    Penalties settle work too, and bonuses take from what settles. One row per ledger row that is not
    fully covered, with the part of it that is unpaid.
    """
    t = tables(spark, source)
    work = distinct_ledger(t.work_records.select("id", "employee_id", "batch_id", "created_at", "total_amount")).where("total_amount > 0")
    work = running_total(work, total("total_amount"), ["employee_id"], [F.col("created_at").asc_nulls_last(), F.col("id").asc()],
                         oldest_first("created_at"), "earned")
    paid = payments_by_employee(t.payments)
    figure = lambda c: F.coalesce(F.col(c), zero())
    settled = paid.select("employee_id", F.greatest(figure("paid") + figure("penalty") - figure("bonus"), zero()).alias("settled"))
    staff = t.employees.select(F.col("id").alias("employee_id"))
    open_part = F.least(F.col("earned") - figure("settled"), F.col("total_amount"))
    return (work.join(staff, "employee_id", "left_semi").join(settled, "employee_id", "left").where(open_part > 0)
            .select("employee_id", "id", "batch_id", "created_at", "total_amount", total(open_part).alias("unpaid")))


def employee_payments(spark: SparkSession, source) -> DataFrame:
    """Each payment numbered within its employee's history, newest first."""
    p = tables(spark, source).payments
    out = number_rows(p, [F.col("created_at").desc_nulls_last(), F.col("id").asc()], part=newest_first("created_at"), by=["employee_id"])
    return out.select("employee_id", "id", "amount", "type", "date", "batch_id", "note", "created_at", "pos")


def _ledger_with_batch(t) -> DataFrame:
    led = distinct_ledger(t.work_records)
    names = t.batches.select(F.col("id").alias("_bid"), F.col("name").alias("batch_name"))
    return led.join(names, led["batch_id"] == names["_bid"], "inner").drop("_bid")


def employee_work_history(spark: SparkSession, source) -> DataFrame:
    """Each employee's distinct ledger rows with the batch name, newest first."""
    t = tables(spark, source)
    out = number_rows(_ledger_with_batch(t), [F.col("created_at").desc_nulls_last(), F.col("id").asc()], part=newest_first("created_at"),
                      by=["employee_id"])
    return out.select("employee_id", "id", "batch_id", "batch_name", "task_id", "stage", "quantity",
                      "rate_per_unit", "total_amount", "note", "created_at", "pos")


WORK_ITEM = ["id", "batch_id", "batch_name", "stage", "quantity", "rate_per_unit", "total_amount", "created_at"]
PAYMENT_ITEM = ["id", "amount", "type", "date", "batch_id", "note", "created_at"]


def _sorted_list(df: DataFrame, key: str, fields: list[str], name: str) -> DataFrame:
    """Per ``key``, the rows as a list of structs, newest ``created_at`` first, ties by id."""
    item = F.struct(*[F.col(f) for f in fields])
    keyed = F.struct((-F.unix_micros("created_at")).alias("k1"), F.col("id").alias("k2"), item.alias("v"))
    return (df.groupBy(key).agg(F.sort_array(F.collect_list(keyed)).alias("_l"))
            .select(F.col(key), F.transform("_l", lambda e: e["v"]).alias(name)))


def salary_statements(spark: SparkSession, source) -> DataFrame:
    """One nested statement per employee: details, balance, work history and payment history.

    Histories are empty lists, never null. Ledger rows of a missing batch stay out of the list
    but still count in ``accrued``.
    """
    t = tables(spark, source)
    emp = t.employees.select(F.col("id").alias("employee_id"), "full_name", "role", "status")
    out = with_balances(emp, t.work_records, t.payments, key="employee_id")
    work = _sorted_list(_ledger_with_batch(t), "employee_id", WORK_ITEM, "work").withColumnRenamed("employee_id", "_w")
    pays = _sorted_list(t.payments, "employee_id", PAYMENT_ITEM, "payments").withColumnRenamed("employee_id", "_p")
    out = (out.join(work, out["employee_id"] == work["_w"], "left")
           .join(pays, out["employee_id"] == pays["_p"], "left"))
    work_t = work.schema["work"].dataType
    pay_t = pays.schema["payments"].dataType
    return out.select(
        "employee_id", "full_name", "role", "status", *BALANCE_COLUMNS,
        F.coalesce(F.col("work"), F.array().cast(work_t)).alias("work"),
        F.coalesce(F.col("payments"), F.array().cast(pay_t)).alias("payments"))


def monthly_pay_ledger(spark: SparkSession, source) -> DataFrame:
    """Each employee's pay account by month of activity: owed at the start, earned, paid out, and
    owed at the end, which opens their next row."""
    t = tables(spark, source)
    none = zero()
    work = (distinct_ledger(t.work_records.select("id", "employee_id", "total_amount", "created_at"))
            .groupBy("employee_id", F.trunc("created_at", "month").alias("month"))
            .agg(F.sum(total("total_amount")).alias("accrued"))
            .select("employee_id", "month", "accrued", none.alias("paid"), none.alias("bonus"), none.alias("penalty")))
    kind = lambda *types: F.sum(F.when(F.col("type").isin(*types), total("amount")).otherwise(zero()))
    pays = (t.payments.groupBy("employee_id", F.trunc("date", "month").alias("month"))
            .agg(kind("salary", "advance").alias("paid"), kind("bonus").alias("bonus"), kind("penalty").alias("penalty"))
            .select("employee_id", "month", none.alias("accrued"), "paid", "bonus", "penalty"))
    months = work.unionByName(pays).groupBy("employee_id", "month").agg(
        *[sum_or_zero(F.col(c)).alias(c) for c in ["accrued", "paid", "bonus", "penalty"]])
    known = t.employees.select(F.col("id").alias("employee_id"))
    change = total(F.col("accrued") + F.col("bonus") - F.col("penalty") - F.col("paid"))
    # A person has one row a month, so a whole account is a short list.
    so_far = Window.partitionBy("employee_id").orderBy("month")
    out = months.join(known, "employee_id", "left_semi").withColumn("closing", total(F.sum(change).over(so_far)))
    return out.select("employee_id", "month", total(F.col("closing") - change).alias("opening"),
                      "accrued", "paid", "bonus", "penalty", "closing")
