"""As-of lookup: for each row, the first "event" row of the same key at or after it.

Used where a row must meet the earliest event at or after its own time (a message and the first
"mark all read" call after it) without forming all (row, event) pairs. Each key's rows are split by
a coarse value that follows the sort order, such as the day. Within a part a running window, read
from the end, holds the event seen last; a small table of the parts' first events serves rows with
no event left in their own part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_event(df: DataFrame, by: list[str], order: list[str], part: Column, event: Column, name: str) -> DataFrame:
    """Add ``name``: the first non-null ``event`` value at or after each row in ``order``.

    ``order`` must make the sort total (end in a unique column), and ``part`` must rise, or stay
    equal, from each row to the next. Rows whose own ``event`` is non-null see themselves.
    """
    keys = [*by, "_part"]
    rows = df.withColumn("_part", part).withColumn("_event", event)
    from_end = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy(*by).orderBy(F.col("_part").desc()).rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy(*keys).agg(F.min_by("_event", F.when(F.col("_event").isNotNull(), F.struct(*order))).alias("_first"))
    firsts = firsts.select(*[F.col(c).alias(f"_of_{c}") for c in keys], F.last("_first", ignorenulls=True).over(later).alias("_later"))
    rows = rows.withColumn("_own", F.last("_event", ignorenulls=True).over(from_end))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in keys])
    out = rows.join(firsts, same).withColumn(name, F.coalesce("_own", "_later"))
    return out.drop("_part", "_event", "_own", "_later", *[f"_of_{c}" for c in keys])
