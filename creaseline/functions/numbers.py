"""Exact rounding of ratios.

Gold measures are rounded half up to two decimals. Rounding a floating-point
quotient misplaces exact halves (201/200 can land either side), so ratios of
non-negative integers are rounded with integer arithmetic instead:
``r2(n / d) = floor((200 n + d) / (2 d)) / 100``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for a >= 0, b > 0: the remainder is removed first, so
    the decimal quotient is a whole number and no rounding can occur."""
    whole = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (whole / b.cast("decimal(38,0)")).cast("long")


def r2(num, den) -> Column:
    """``num / den`` rounded half up to 2 decimals, as double; null when ``den`` is 0 or null.

    Both arguments are non-negative integer columns (or names). Integer
    division keeps the result exact for any bigint inputs that fit in 63 bits.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    return F.when(d > 0, _floor_div(n * 200 + d, d * 2).cast("double") / 100.0)


def r2_percent(part, whole) -> Column:
    """``100 * part / whole`` rounded half up to 2 decimals."""
    return r2(_col(part).cast("long") * 100, whole)


def r2_or_zero(num, den) -> Column:
    """Like :func:`r2` but 0.0 when the denominator is 0."""
    return F.coalesce(r2(num, den), F.lit(0.0))


def hundredths(value) -> Column:
    """A value already rounded to 2 decimals, as an exact integer count of hundredths."""
    return F.round(_col(value) * 100).cast("long")


def r2_hundredths(num_hundredths, den) -> Column:
    """``(num_hundredths / 100) / den`` rounded half up to 2 decimals; null when den is 0."""
    n = _col(num_hundredths).cast("long")
    d = _col(den).cast("long")
    return F.when(d > 0, _floor_div(n * 2 + d, d * 2).cast("double") / 100.0)


def signed_ratio(num, den, digits: int) -> Column:
    """``num / den`` rounded to ``digits`` decimals, halves away from zero, for a numerator of either sign."""
    n, d, scale = _col(num).cast("long"), _col(den).cast("long"), 10**digits
    size = _floor_div(F.abs(n) * 2 * scale + d, d * 2).cast("double") / scale
    return F.when(d > 0, F.when(n < 0, -size).otherwise(size))
