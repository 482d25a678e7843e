"""Declared schemas of the factory tables and the defaults of their optional columns."""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampType()
DATE = T.DateType()
MONEY = T.DecimalType(14, 2)
LEDGER_MONEY = T.DecimalType(16, 2)
QUANTITY = T.DecimalType(12, 2)
RATE = T.DecimalType(14, 4)
TOTAL = T.DecimalType(38, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "employees": _schema(
        ("id", LONG), ("full_name", STR), ("phone", STR), ("pin_hash", STR), ("role", STR),
        ("status", STR), ("lang", STR), ("failed_attempts", INT), ("locked_until", TS),
        ("created_at", TS), ("updated_at", TS), ("dismissed_at", TS)),
    "sessions": _schema(
        ("token", LONG), ("employee_id", LONG), ("created_at", TS), ("expires_at", TS)),
    "batches": _schema(
        ("id", LONG), ("name", STR), ("client_name", STR), ("product_type", STR),
        ("fabric_name", STR), ("fabric_unit", STR), ("fabric_quantity", QUANTITY),
        ("fabric_price_usd", MONEY), ("usd_rate", RATE), ("fabric_cost_usd", MONEY),
        ("fabric_cost", MONEY), ("planned_quantity", INT), ("actual_quantity", INT),
        ("sale_price_per_unit", MONEY), ("current_stage", STR), ("status", STR),
        ("created_by", LONG), ("notes", STR), ("created_at", TS), ("updated_at", TS),
        ("completed_at", TS), ("archived_at", TS)),
    "tasks": _schema(
        ("id", LONG), ("batch_id", LONG), ("employee_id", LONG), ("assigned_by", LONG),
        ("stage", STR), ("planned_quantity", INT), ("completed_quantity", INT),
        ("rate_per_unit", MONEY), ("size", STR), ("status", STR), ("notes", STR),
        ("created_at", TS), ("updated_at", TS), ("completed_at", TS)),
    "work_records": _schema(
        ("id", LONG), ("task_id", LONG), ("batch_id", LONG), ("employee_id", LONG),
        ("stage", STR), ("quantity", INT), ("rate_per_unit", MONEY),
        ("total_amount", LEDGER_MONEY), ("note", STR), ("created_by", LONG), ("created_at", TS)),
    "payments": _schema(
        ("id", LONG), ("employee_id", LONG), ("amount", MONEY), ("type", STR), ("date", DATE),
        ("batch_id", LONG), ("note", STR), ("created_by", LONG), ("created_at", TS)),
    "advance_requests": _schema(
        ("id", LONG), ("employee_id", LONG), ("amount", MONEY), ("comment", STR), ("status", STR),
        ("admin_comment", STR), ("resolved_by", LONG), ("created_at", TS), ("resolved_at", TS)),
    "expenses": _schema(
        ("id", LONG), ("batch_id", LONG), ("category", STR), ("amount", MONEY),
        ("description", STR), ("date", DATE), ("created_by", LONG), ("created_at", TS),
        ("updated_at", TS)),
    "notifications": _schema(
        ("id", LONG), ("recipient_id", LONG), ("recipient_role", STR), ("message", STR),
        ("type", STR), ("is_read", BOOL), ("related_batch_id", LONG), ("related_task_id", LONG),
        ("related_advance_request_id", LONG), ("created_at", TS)),
    "rpc_calls": _schema(
        ("call_id", LONG), ("ts", TS), ("token", LONG), ("fn", STR), ("args", STR)),
    "login_attempts": _schema(
        ("attempt_id", LONG), ("ts", TS), ("phone", STR), ("pin_ok", BOOL)),
    "ui_labels": _schema(("lang", STR), ("key", STR), ("label", STR)),
}

# The nine tables of the factory database (the rest are logs and lookups).
FACTORY_TABLES = [
    "employees", "sessions", "batches", "tasks", "work_records", "payments",
    "advance_requests", "expenses", "notifications",
]

# Declared column defaults, used when a column is absent from the stored files.
# Values are SQL expressions; "+30d" on sessions.expires_at is relative to created_at.
DEFAULTS: dict[str, dict[str, str]] = {
    "employees": {"role": "'seamstress'", "status": "'active'", "lang": "'ru'", "failed_attempts": "0"},
    "sessions": {"expires_at": "created_at + INTERVAL 30 DAYS"},
    "batches": {"fabric_unit": "'meter'", "fabric_cost_usd": "0", "fabric_cost": "0",
                "current_stage": "'cutting'", "status": "'active'"},
    "tasks": {"completed_quantity": "0", "status": "'pending'"},
    "advance_requests": {"status": "'pending'"},
    "expenses": {"category": "'other'"},
    "notifications": {"type": "'system'", "is_read": "false"},
}

# Columns that may never be null, per table (the schema's NOT NULL columns).
REQUIRED: dict[str, list[str]] = {
    "employees": ["id", "full_name", "phone", "pin_hash", "role", "status", "lang",
                  "failed_attempts", "created_at", "updated_at"],
    "sessions": ["token", "employee_id", "created_at", "expires_at"],
    "batches": ["id", "name", "fabric_unit", "fabric_cost_usd", "fabric_cost", "current_stage",
                "status", "created_at", "updated_at"],
    "tasks": ["id", "batch_id", "employee_id", "stage", "planned_quantity", "completed_quantity",
              "rate_per_unit", "status", "created_at", "updated_at"],
    "work_records": ["id", "task_id", "batch_id", "employee_id", "stage", "quantity",
                     "rate_per_unit", "total_amount", "created_at"],
    "payments": ["id", "employee_id", "amount", "type", "date", "created_at"],
    "advance_requests": ["id", "employee_id", "amount", "status", "created_at"],
    "expenses": ["id", "category", "amount", "date", "created_at", "updated_at"],
    "notifications": ["id", "message", "type", "is_read", "created_at"],
}
