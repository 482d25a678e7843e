"""Display formatting in the Russian style the factory's staff read."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"


def ru_number(amount: Column, places: int = 2) -> Column:
    """At most ``places`` decimals (half away from zero), trailing zeros dropped, digit groups
    split by a no-break space and a decimal comma; null as 0. 1234567.5 -> '1 234 567,5'."""
    rounded = F.round(F.coalesce(amount, F.lit(0)), places)
    s = F.format_number(rounded, places)
    s = F.regexp_replace(s, r"(\.\d*?)0+$", "$1")
    s = F.regexp_replace(s, r"\.$", "")
    return F.translate(s, ",.", NBSP + ",")


def day_month_year(d: Column) -> Column:
    """dd.MM.yyyy; null as empty text."""
    return F.coalesce(F.date_format(d, "dd.MM.yyyy"), F.lit(""))


def day_month_time(ts: Column) -> Column:
    """dd.MM, HH:mm in the session time zone (UTC); null as empty text."""
    return F.coalesce(F.date_format(ts, "dd.MM, HH:mm"), F.lit(""))
