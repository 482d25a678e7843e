"""Staff commands: hire, edit, dismiss or reactivate employees, and set interface languages.

Phones are unique. A phone is checked against the opening table and against earlier accepted
calls of the same job: the first accepted claim on a phone wins, and a phone freed by an edit
stays taken until the next snapshot. The claim is a per-phone "first valid call" aggregate, so
no call is compared with every other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions.domains import LANGUAGES, ROLES
from ...sources.gateway import arg, arg_long, arg_whole, command_calls
from ...sources.tables import tables
from . import first_error, when_accepted
from .publish import not_held, publish


def _staff_args(c: DataFrame) -> DataFrame:
    pin_len, pin_bad = arg_whole("pin_length")
    return c.select("*", arg("full_name").alias("a_name"), arg("phone").alias("phone"),
                    arg("role").alias("a_role"), pin_len.alias("a_pin_len"), arg("pin_hash").alias("a_pin_hash"))


def _first_claims(c: DataFrame, candidate, owner: str) -> DataFrame:
    """Per phone, the (ts, call_id) and owner of the first candidate call."""
    return (c.where(candidate).groupBy(F.col("phone").alias("_cphone"))
            .agg(F.min(F.struct("ts", "call_id", F.col(owner).alias("owner"))).alias("_claim")))


def _claimed_earlier(owner: str) -> F.Column:
    earlier = F.struct(F.col("_claim.ts"), F.col("_claim.call_id")) < F.struct(F.col("ts"), F.col("call_id"))
    return F.col("_claim").isNotNull() & earlier & (F.col("_claim.owner") != F.col(owner))


def create_employees_outcomes(t) -> DataFrame:
    c = _staff_args(command_calls(t, ["create_employee"]))
    held = t.employees.select(F.col("phone").alias("_hphone")).distinct()
    c = c.join(held, c["phone"] == held["_hphone"], "left")
    short = F.col("a_pin_len").isNull() | (F.col("a_pin_len") < 4)
    invalid = F.col("a_name").isNull() | F.col("phone").isNull() | F.col("a_role").isNull() | ~F.col("a_role").isin(*ROLES)
    candidate = F.col("error_code").isNull() & ~short & F.col("_hphone").isNull() & ~invalid
    c = c.withColumn("_self", F.col("call_id"))
    claims = _first_claims(c, candidate, "_self")
    c = c.join(claims, c["phone"] == claims["_cphone"], "left")
    err = first_error((short, "PIN_TOO_SHORT"),
                      (F.col("_hphone").isNotNull() | _claimed_earlier("_self"), "PHONE_TAKEN"),
                      (invalid, "CONSTRAINT"))
    return c.withColumn("error_code", err).withColumn("new_id", when_accepted(F.col("call_id"), "error_code"))


def new_employees(outcomes: DataFrame) -> DataFrame:
    ok = outcomes.where(F.col("error_code").isNull())
    return ok.select(F.col("call_id").alias("id"), F.col("a_name").alias("full_name"), "phone",
                     F.col("a_pin_hash").alias("pin_hash"), F.col("a_role").alias("role"),
                     F.lit("active").alias("status"), F.lit("ru").alias("lang"), F.lit(0).alias("failed_attempts"),
                     F.lit(None).cast("timestamp").alias("locked_until"), F.col("ts").alias("created_at"),
                     F.col("ts").alias("updated_at"), F.lit(None).cast("timestamp").alias("dismissed_at"))


def update_employees_outcomes(t) -> DataFrame:
    c = _staff_args(command_calls(t, ["update_employee"])).withColumn("employee_id", arg_long("id"))
    e = t.employees.select(F.col("id").alias("_eid"))
    c = c.join(e, c["employee_id"] == e["_eid"], "left")
    held = t.employees.select(F.col("phone").alias("_hphone"), F.col("id").alias("_hid"))
    held_by_other = (c.join(held, (c["phone"] == held["_hphone"]) & ~held["_hid"].eqNullSafe(c["employee_id"]), "left_semi")
                     .select(F.col("call_id").alias("_taken")))
    c = c.join(held_by_other, c["call_id"] == held_by_other["_taken"], "left")
    invalid = F.col("a_name").isNull() | F.col("phone").isNull() | F.col("a_role").isNull() | ~F.col("a_role").isin(*ROLES)
    candidate = (F.col("error_code").isNull() & F.col("_taken").isNull() & F.col("_eid").isNotNull() & ~invalid)
    claims = _first_claims(c, candidate, "employee_id")
    c = c.join(claims, c["phone"] == claims["_cphone"], "left")
    err = first_error((F.col("_taken").isNotNull() | _claimed_earlier("employee_id"), "PHONE_TAKEN"),
                      (F.col("_eid").isNull(), "NOT_FOUND"),
                      (invalid, "CONSTRAINT"))
    return c.withColumn("error_code", err)


def employees_after_updates(employees: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each id as left by its last accepted edit; the PIN hash changes only with a long PIN."""
    ok = outcomes.where(F.col("error_code").isNull()).withColumn(
        "_pin", F.when((F.col("a_pin_len") >= 4) & F.col("a_pin_hash").isNotNull(), F.col("a_pin_hash")))
    last = ok.groupBy(F.col("employee_id").alias("_u")).agg(
        F.max_by(F.struct("a_name", "phone", "a_role", "ts"), F.struct("ts", "call_id")).alias("u"),
        F.max_by("_pin", F.when(F.col("_pin").isNotNull(), F.struct("ts", "call_id"))).alias("_pin"))
    x = employees.join(last, employees["id"] == last["_u"], "left")
    hit = F.col("_u").isNotNull()
    repl = {"full_name": "u.a_name", "phone": "u.phone", "role": "u.a_role", "updated_at": "u.ts"}
    return x.select(*[F.when(hit, F.col(repl[c])).otherwise(F.col(c)).alias(c) if c in repl
                      else F.coalesce(F.col("_pin"), F.col(c)).alias(c) if c == "pin_hash"
                      else F.col(c) for c in employees.columns])


def employee_status_outcomes(spark: SparkSession, source) -> DataFrame:
    """Validate dismiss_employee and reactivate_employee calls."""
    t = tables(spark, source)
    c = command_calls(t, ["dismiss_employee", "reactivate_employee"]).withColumn("employee_id", arg_long("id"))
    e = t.employees.select(F.col("id").alias("_eid"))
    c = c.join(e, c["employee_id"] == e["_eid"], "left")
    dismiss = F.col("fn") == "dismiss_employee"
    err = first_error((dismiss & (F.col("employee_id") == F.col("actor_id")), "CANNOT_DISMISS_SELF"),
                      (F.col("_eid").isNull(), "NOT_FOUND"))
    c = c.withColumn("error", err)
    return c.select("call_id", "ts", "fn", "actor_id", "employee_id", F.col("error").alias("error_code"),
                    when_accepted(F.when(dismiss, "dismissed").otherwise("active")).alias("status_after"))


def employees_after_status(employees: DataFrame, outcomes: DataFrame) -> DataFrame:
    ok = outcomes.where(F.col("error_code").isNull())
    last = ok.groupBy(F.col("employee_id").alias("_u")).agg(
        F.max_by(F.struct("status_after", "ts"), F.struct("ts", "call_id")).alias("u"))
    x = employees.join(last, employees["id"] == last["_u"], "left")
    hit = F.col("_u").isNotNull()
    dismissed_at = F.when(F.col("u.status_after") == "dismissed", F.col("u.ts"))
    return x.select(*[F.when(hit, F.col("u.status_after")).otherwise(F.col(c)).alias(c) if c == "status"
                      else F.when(hit, dismissed_at).otherwise(F.col(c)).alias(c) if c == "dismissed_at"
                      else F.when(hit, F.col("u.ts")).otherwise(F.col(c)).alias(c) if c == "updated_at"
                      else F.col(c) for c in employees.columns])


def sessions_after_status(sessions: DataFrame, employees_next: DataFrame) -> DataFrame:
    """Sessions of employees dismissed in the new snapshot are ended."""
    gone = employees_next.where(F.col("status") == "dismissed").select(F.col("id").alias("_gid"))
    return sessions.join(gone, sessions["employee_id"] == gone["_gid"], "left_anti")


def session_ends(calls: DataFrame, sessions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """When each session was ended, by its logout or its owner's dismissal: token and ended, a
    struct of ts and call_id. ``outcomes`` are those of dismissals and reactivations."""
    gone = outcomes.where(F.col("error_code").isNull() & (F.col("status_after") == "dismissed"))
    gone = gone.select("ts", "call_id", "employee_id").join(
        sessions.select("token", "employee_id", "created_at"), "employee_id").where("created_at <= ts")
    left = calls.where((F.col("fn") == "logout") & F.col("token").isNotNull())
    return (gone.select("token", "ts", "call_id").unionByName(left.select("token", "ts", "call_id"))
            .groupBy("token").agg(F.min(F.struct("ts", "call_id")).alias("ended")))


def calls_in_session(calls: DataFrame, ends: DataFrame) -> DataFrame:
    """The calls, without their token where its session had ended by then. Earlier calls keep it."""
    after = F.struct("ts", "call_id") > F.col("ended")
    token = F.when(~F.coalesce(after, F.lit(False)), F.col("token"))
    return calls.join(ends, "token", "left").withColumn("token", token).select(*calls.columns)


def language_outcomes(spark: SparkSession, source) -> DataFrame:
    """Validate set_my_lang calls: only ru, ky or en, exactly."""
    t = tables(spark, source)
    c = command_calls(t, ["set_my_lang"]).withColumn("lang", arg("lang"))
    err = first_error((F.col("lang").isNull() | ~F.col("lang").isin(*LANGUAGES), "BAD_LANG"))
    return c.select("call_id", "ts", "actor_id", "lang", err.alias("error_code"))


def employees_after_languages(employees: DataFrame, outcomes: DataFrame) -> DataFrame:
    ok = outcomes.where(F.col("error_code").isNull())
    last = ok.groupBy(F.col("actor_id").alias("_u")).agg(F.max_by("lang", F.struct("ts", "call_id")).alias("_lang"))
    x = employees.join(last, employees["id"] == last["_u"], "left")
    return x.select(*[F.coalesce(F.col("_lang"), F.col(c)).alias(c) if c == "lang" else F.col(c)
                      for c in employees.columns])


def create_employees(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Apply create_employee calls: accepted staff join as active employees (id = call_id)."""
    t = tables(spark, source)
    done = publish("create-employees", create_employees_outcomes(t),
                   {"employees_added": lambda o: not_held(new_employees(o), t.employees),
                    "employees": lambda o: t.employees.unionByName(not_held(new_employees(o), t.employees))}, out_dir)
    return done.select("call_id", "ts", "actor_id", "phone", "error_code", "new_id")


def update_employees(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Apply update_employee calls in order; phones already taken are refused."""
    t = tables(spark, source)
    done = publish("update-employees", update_employees_outcomes(t),
                   {"employees": lambda o: employees_after_updates(t.employees, o)}, out_dir)
    return done.select("call_id", "ts", "actor_id", "employee_id", "error_code")


def set_employee_status(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Apply dismiss_employee and reactivate_employee calls; dismissed people's sessions end."""
    t = tables(spark, source)
    after = lambda o: employees_after_status(t.employees, o)
    return publish("set-employee-status", employee_status_outcomes(spark, t),
                   {"employees": after, "sessions": lambda o: sessions_after_status(t.sessions, after(o))}, out_dir)


def set_languages(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Apply set_my_lang calls: each caller's language becomes the last valid one they chose."""
    t = tables(spark, source)
    return publish("set-languages", language_outcomes(spark, t),
                   {"employees": lambda o: employees_after_languages(t.employees, o)}, out_dir)
