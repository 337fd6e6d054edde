"""Exact integer arithmetic for the rounding rules of the reports.

Averages are kept as an exact (sum, count) pair and rounded once, half up,
instead of rounding an intermediate decimal quotient first.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def truncated_percent(part: Column, whole: Column) -> Column:
    """100 * part / whole in integer division (2 of 3 gives 66); NULL when whole is 0."""
    return F.when(whole != 0, _div(part.cast("long") * 100, whole))


def _div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero."""
    return F.call_function("div", a, b)


def half_up_mean(total: Column, count: Column, places: int = 2) -> Column:
    """Mean ``total / count`` rounded half up (away from zero) to ``places``, as double.

    ``total`` must be an exact decimal sum with at most ``places`` decimals;
    NULL when ``count`` is 0.
    """
    scale = 10 ** places
    units = (total * scale).cast("long")
    num = F.abs(units) * 2 + count
    rounded = _div(num, count * 2) * F.signum(units).cast("long")
    return F.when(count > 0, rounded / F.lit(float(scale)))


def minute_field(total_seconds: Column, count: Column) -> Column:
    """Minutes field of the mean interval ``total_seconds / count``: the whole
    minutes of the mean, truncated toward zero, less whole hours. Keeps the
    sign of the mean, so -4 h 4 min gives -4. NULL when ``count`` is 0."""
    minutes = _div(total_seconds, count * 60)
    return F.when(count > 0, minutes - _div(minutes, F.lit(60)) * 60)
