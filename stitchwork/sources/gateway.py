"""The gateway's log of write calls, read as checked commands.

Each call is reduced to one row per ``call_id`` (repeated deliveries are copies), its JSON
arguments parsed once into a ``map<string,string>`` of raw argument text (numbers sent as text
and as numbers look alike), its session token resolved to the acting employee as of the call,
and its first gateway-level rejection reason computed. Reading a subset of functions pushes the
``fn`` filter into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The gateway's callable write functions, and which roles may call each (None: no session needed).
ALL_ROLES = ["admin", "technologist", "cutter", "seamstress", "ironer", "packer"]
ROLE_RULES: dict[str, list[str] | None] = {
    "logout": None,
    "set_my_lang": ALL_ROLES,
    "mark_notification_read": ALL_ROLES,
    "mark_all_read": ALL_ROLES,
    "create_advance_request": ALL_ROLES,
    "submit_work": ALL_ROLES,
    "advance_stage": ["admin", "technologist"],
    "create_task": ["admin", "technologist"],
    "update_task": ["admin", "technologist"],
    "cancel_task": ["admin", "technologist"],
    "create_payment": ["admin", "technologist"],
    "create_batch": ["admin", "technologist", "cutter"],
    "update_batch": ["admin", "technologist", "cutter"],
    "create_employee": ["admin"],
    "update_employee": ["admin"],
    "dismiss_employee": ["admin"],
    "reactivate_employee": ["admin"],
    "archive_batch": ["admin"],
    "cancel_batch": ["admin"],
    "reopen_batch": ["admin"],
    "resolve_advance_request": ["admin"],
    "create_expense": ["admin"],
}
CALL_FUNCTIONS = list(ROLE_RULES)


def distinct_calls(rpc_calls: DataFrame, fns: list[str] | None = None) -> DataFrame:
    """One row per call_id with ``n_delivered``; copies are identical, so min() picks the value."""
    rc = rpc_calls if fns is None else rpc_calls.where(F.col("fn").isin(*fns))
    return rc.groupBy("call_id").agg(
        F.min("ts").alias("ts"), F.min("token").alias("token"), F.min("fn").alias("fn"),
        F.min("args").alias("args"), F.count(F.lit(1)).cast("int").alias("n_delivered"))


def resolve_sessions(calls: DataFrame, sessions: DataFrame, employees: DataFrame) -> DataFrame:
    """Add ``actor_id``, ``actor_role``, ``actor_status`` and ``auth_error`` to calls.

    The session must carry the call's token and still be valid at the call (expires_at > ts);
    its employee must exist. Tokens are unique, so the join never multiplies calls.
    """
    s = sessions.select(F.col("token").alias("_tok"), F.col("employee_id").alias("_semp"),
                        F.col("expires_at").alias("_exp"))
    x = calls.join(s, (calls["token"] == s["_tok"]) & (s["_exp"] > calls["ts"]), "left")
    e = employees.select(F.col("id").alias("actor_id"), F.col("role").alias("actor_role"),
                         F.col("status").alias("actor_status"))
    x = x.join(e, x["_semp"] == e["actor_id"], "left").drop("_tok", "_semp", "_exp")
    auth = (F.when(F.col("actor_id").isNull(), F.lit("AUTH_INVALID"))
            .when(F.col("actor_status") == "dismissed", F.lit("AUTH_DISMISSED")))
    return x.withColumn("auth_error", auth)


def role_allowed(fn: Column, role: Column) -> Column:
    """Whether ``role`` may call ``fn``; a fixed 22-entry lookup held inline in the plan."""
    entries = []
    for name, roles in ROLE_RULES.items():
        entries += [F.lit(name), F.array(*[F.lit(r) for r in (roles or ALL_ROLES)])]
    return F.coalesce(F.array_contains(F.create_map(*entries)[fn], role), F.lit(False))


def parse_args(args: Column) -> Column:
    """Arguments by name as raw text; null when the text is not a JSON object."""
    return F.when(F.json_object_keys(args).isNotNull(), F.from_json(args, "map<string,string>"))


def checked_calls(calls: DataFrame, sessions: DataFrame, employees: DataFrame) -> DataFrame:
    """Distinct calls with parsed ``a`` (argument map), actor and the gateway's ``error_code``.

    First applicable: BAD_ARGS (args not a JSON object, or unknown fn), AUTH_INVALID,
    AUTH_DISMISSED, FORBIDDEN (role may not call fn). A logout is never refused for its session.
    """
    x = resolve_sessions(calls, sessions, employees).withColumn("a", parse_args(F.col("args")))
    is_logout = F.col("fn") == "logout"
    err = (F.when(F.col("a").isNull() | ~F.col("fn").isin(*CALL_FUNCTIONS), F.lit("BAD_ARGS"))
           .when(is_logout, F.lit(None))
           .when(F.col("auth_error").isNotNull(), F.col("auth_error"))
           .when(~role_allowed(F.col("fn"), F.col("actor_role")), F.lit("FORBIDDEN")))
    return x.withColumn("error_code", err.cast("string"))


def command_calls(t, fns: list[str]) -> DataFrame:
    """Checked calls of the given functions from a ``Tables`` bundle, which may hold them checked already."""
    if t.checked_calls is not None:
        return t.checked_calls.where(F.col("fn").isin(*fns))
    return checked_calls(distinct_calls(t.rpc_calls, fns), t.sessions, t.employees)


# Argument readers. Every argument arrives as text; a missing key is null.

def arg(name: str) -> Column:
    return F.col("a")[name]


def arg_long(name: str) -> Column:
    return F.expr(f"try_cast(a['{name}'] AS BIGINT)")


def arg_number(name: str) -> Column:
    """The argument as an exact decimal; null when missing or not a number."""
    return F.expr(f"try_cast(trim(a['{name}']) AS DECIMAL(38,10))")


def arg_whole(name: str) -> tuple[Column, Column]:
    """(value as int, is_bad): is_bad when given but not a whole number that fits an int."""
    num = arg_number(name)
    whole = num.isNotNull() & (num == F.floor(num)) & (num.between(-2147483648, 2147483647))
    bad = arg(name).isNotNull() & ~whole
    return F.when(whole, num.cast("int")), bad


def arg_bool(name: str) -> Column:
    return F.expr(f"try_cast(a['{name}'] AS BOOLEAN)")


def arg_date(name: str) -> tuple[Column, Column]:
    """(date, is_bad) for a yyyy-MM-dd argument."""
    d = F.expr(f"try_to_date(a['{name}'], 'yyyy-MM-dd')")
    return d, arg(name).isNotNull() & d.isNull()
