"""Aggregate and arithmetic expressions with exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trunc_div(num: Column | str, den: Column | str) -> Column:
    """Integer quotient truncated toward zero, exact for 38-digit operands.

    ``den`` must be positive; the result is a 38-digit decimal (cast as needed).
    Float division would lose the last digits of large sums.
    """
    a = _c(num).cast("decimal(38,0)")
    b = _c(den).cast("decimal(38,0)")
    a_abs = F.abs(a)
    q = ((a_abs - F.pmod(a_abs, b)) / b).cast("decimal(38,0)")
    return F.when(b > 0, F.when(a < 0, -q).otherwise(q))


def truncated_mean(col: Column | str) -> Column:
    """Mean of integers truncated toward zero, as a long; NULL without values."""
    c = _c(col)
    return trunc_div(F.sum(c), F.count(c)).cast("long")


def six_place_mean(col: Column | str) -> Column:
    """Mean truncated toward zero to six decimals, as a double; NULL without values.

    The sum is taken as a 38-digit decimal, so no overflow or float error enters
    before the single final conversion.
    """
    c = _c(col)
    scaled = F.sum(c.cast("decimal(28,0)")) * F.lit(1_000_000)
    micros = trunc_div(scaled, F.count(c))
    return (micros / F.lit(1_000_000)).cast("double")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    n = _c(num)
    d = _c(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))
