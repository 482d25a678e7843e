"""Exact decimal arithmetic for money, quantities and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"
RATIO_TYPE = "decimal(38,6)"


def total(col: Column | str) -> Column:
    """A money column widened to decimal(38,2); sums are exact."""
    return (F.col(col) if isinstance(col, str) else col).cast(TOTAL_TYPE)


def zero() -> Column:
    return F.lit(0).cast(TOTAL_TYPE)


def sum_or_zero(col: Column) -> Column:
    """Exact sum that is 0.00, never null, over no rows."""
    return F.coalesce(F.sum(col).cast(TOTAL_TYPE), zero())


def ratio(num: Column, den: Column, scale: int = 6) -> Column:
    """num / den rounded half away from zero to ``scale`` places, as decimal(38, scale).

    Both sides are narrowed to decimal(20,2) first so that Spark keeps 18 fractional digits
    before the single final rounding; callers guard against a zero denominator.
    """
    q = num.cast("decimal(20,2)") / den.cast("decimal(20,2)")
    return F.round(q, scale).cast(f"decimal(38,{scale})")


def fabric_costs(quantity: Column, price_usd: Column, usd_rate: Column) -> tuple[Column, Column]:
    """Fabric cost in USD and in som; a null input counts as 0.

    USD = quantity * price, som = the unrounded USD product * rate; each is rounded half away
    from zero to 2 places only when stored. The USD product is held in decimal(23,4), so that all
    eight places of its product with the rate are kept; a cost too large to store is null.
    """
    q = F.coalesce(quantity.try_cast("decimal(12,2)"), F.lit(0).cast("decimal(12,2)"))
    p = F.coalesce(price_usd.try_cast("decimal(14,2)"), F.lit(0).cast("decimal(14,2)"))
    r = F.coalesce(usd_rate.try_cast("decimal(14,4)"), F.lit(0).cast("decimal(14,4)"))
    usd_exact = (q * p).try_cast("decimal(23,4)")
    som_exact = usd_exact * r
    return F.round(usd_exact, 2).try_cast("decimal(14,2)"), F.round(som_exact, 2).try_cast("decimal(14,2)")
