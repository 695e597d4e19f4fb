"""Ratios and percentages that behave the same in every session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when either side is NULL or ``den`` is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def floor_div(x: Column, y: Column) -> Column:
    """Exact ``floor(x / y)`` for longs with ``y > 0``.

    A double quotient gives an estimate within one of the answer; the long
    remainder then corrects it, so the result is exact beyond 2**53 too.
    """
    x = x.cast("long")
    y = y.cast("long")
    q = F.floor(x.cast("double") / y.cast("double")).cast("long")
    r = x - q * y
    return F.when(r < 0, q - 1).when(r >= y, q + 1).otherwise(q)


def pct_half_up(num: Column, den: Column) -> Column:
    """``100 * num / den`` rounded half-up to two decimals from the exact fraction.

    The rounding is done in integers, ``(20000*num + den) div (2*den)``, so a
    tie such as 201 of 20,000 gives 1.01 rather than whatever the nearest
    binary double happens to round to.  Counts are non-negative.  NULL when
    ``den`` is 0 or either side is NULL.
    """
    n = num.cast("long")
    d = den.cast("long")
    return F.when(d > 0, floor_div(n * 20000 + d, d * 2) / F.lit(100.0))
