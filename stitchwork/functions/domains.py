"""Value domains of the factory schema, in declaration order, and column helpers over them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enumerations of the factory schema, each in its declared order (the order reports sort by).
ROLES = ["admin", "technologist", "cutter", "seamstress", "ironer", "packer"]
EMPLOYEE_STATUSES = ["active", "dismissed"]
BATCH_STAGES = ["cutting", "sewing", "ironing", "packing", "completed"]
BATCH_STATUSES = ["active", "paused", "completed", "archived", "cancelled"]
TASK_STAGES = ["cutting", "sewing", "ironing", "packing", "technologist"]
TASK_STATUSES = ["pending", "in_progress", "completed", "cancelled"]
PAYMENT_TYPES = ["salary", "advance", "bonus", "penalty"]
ADVANCE_STATUSES = ["pending", "approved", "rejected", "paid"]
EXPENSE_CATEGORIES = ["fabric", "accessories", "logistics", "rent", "utilities", "salary", "repair", "other"]
NOTIFICATION_TYPES = [
    "batch_created", "task_assigned", "task_completed", "stage_completed", "batch_completed",
    "advance_requested", "advance_approved", "advance_rejected", "payment_created",
    "expense_created", "system",
]
LANGUAGES = ["ru", "ky", "en"]

# The four stages a batch works through before it is completed.
WORKING_STAGES = BATCH_STAGES[:4]

MANAGER_ROLES = ["admin", "technologist"]
LIVE_EXCLUDED = ["archived", "cancelled"]
OPEN_TASK_STATUSES = ["pending", "in_progress"]
FINISHED_TASK_STATUSES = ["completed", "cancelled"]


def position(col: Column | str, values: list[str]) -> Column:
    """1-based place of the value in ``values``; 0 when absent, null when the value is null."""
    return F.array_position(F.array(*[F.lit(v) for v in values]), F.col(col) if isinstance(col, str) else col).cast("int")


def is_live(status: str = "status") -> Column:
    """A live batch is neither archived nor cancelled."""
    return ~F.col(status).isin(*LIVE_EXCLUDED)


def next_batch_stage(stage: Column) -> Column:
    """The stage after ``stage`` in batch order; null after completed or for unknown values."""
    pos = position(stage, BATCH_STAGES)
    return F.when((pos > 0) & (pos < len(BATCH_STAGES)),
                  F.element_at(F.array(*[F.lit(v) for v in BATCH_STAGES]), pos + 1))
