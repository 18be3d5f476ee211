"""Numeric helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int) -> Column:
    """Round half to even at ``places`` decimals on the binary value, as NumPy does (``rint`` of the scaled value)."""
    scale = 10.0**places
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def ratio_or(numerator: Column | str, denominator: Column | str, default: float | None) -> Column:
    """numerator / denominator, or ``default`` when the denominator is 0 or missing."""
    q = F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))
    return q if default is None else F.coalesce(q, F.lit(float(default)))


def pct_change(current: Column | str, base: Column | str) -> Column:
    """100 * (current - base) / base; NULL when the base is missing or 0."""
    b = col(base).cast("double")
    return F.lit(100.0) * F.try_divide(col(current).cast("double") - b, b)


def weighted_sum(weights: dict[str, float], columns: dict[str, Column] | None = None) -> Column:
    """Sum of weight * column; a column missing from ``columns`` (when given) counts as 0."""
    total = F.lit(0.0)
    for name, w in weights.items():
        c = F.col(name) if columns is None else columns.get(name, F.lit(0.0))
        total = total + F.lit(float(w)) * F.coalesce(c.cast("double"), F.lit(0.0))
    return total


def exact_ratio_half_even(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator rounded half to even at ``places`` decimals, computed exactly.

    Both arguments must be exact integers (whole-number decimals or longs). The quotient is formed by integer
    division with remainder, so ties are detected exactly whatever the size of the group.
    """
    p = (F.abs(numerator).cast("decimal(38,0)") * F.lit(10**places).cast("decimal(38,0)"))
    q = denominator.cast("decimal(38,0)")
    div = F.floor(p / q).cast("decimal(38,0)")
    rem = p - div * q
    up = F.when(rem * 2 > q, 1).when((rem * 2 == q) & (F.pmod(div, F.lit(2)) == 1), 1).otherwise(0)
    mag = (div + up).cast("double") / F.lit(10.0**places)
    return F.when(q == 0, F.lit(None).cast("double")).otherwise(F.when(numerator < 0, -mag).otherwise(mag))


def decimal_number(text: Column) -> Column:
    """Text that is a decimal number as a double, else NULL; type suffixes (``70d``) and ``NaN`` are no numbers."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
