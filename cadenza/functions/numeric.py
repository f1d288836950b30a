"""Rounding and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(x: Column, digits: int) -> Column:
    """Round a double half-up the way the reports print it.

    ``floor(x * 10^d + 0.5) / 10^d`` on the binary double; ``digits=0``
    gives a whole number (bigint).
    """
    if digits == 0:
        return F.floor(x + F.lit(0.5))
    scale = float(10 ** digits)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def safe_div(num: Column, den: Column) -> Column:
    """``num / max(den, 1)`` as a double: never divides by zero."""
    return num.cast("double") / F.greatest(den, F.lit(1)).cast("double")


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def count_if(cond: Column) -> Column:
    return F.count_if(cond)
