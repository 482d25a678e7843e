"""Bulk application of the gateway's write calls.

Every job takes one kind of call against one opening snapshot and returns one outcome row per
distinct call: the first error that applies, or null when the call is accepted, with the values
the call produced. Checks that do not depend on earlier calls are plain column expressions;
only calls that pass them reach an ordered per-key pass (a fold, a running window, or a
first-claim aggregate). Writers turn the accepted outcomes into the next snapshot of each table,
always in a new folder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_error(*checks: tuple[Column, str], gate: str = "error_code") -> Column:
    """The gateway error, else the code of the first check whose condition is true."""
    expr = F.when(F.col(gate).isNotNull(), F.col(gate))
    for cond, code in checks:
        expr = expr.when(F.coalesce(cond, F.lit(False)), F.lit(code))
    return expr.cast("string")


def when_accepted(value: Column, col: str = "error") -> Column:
    return F.when(F.col(col).isNull(), value)


CALL_ORDER = ["ts", "call_id"]
