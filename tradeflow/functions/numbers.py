"""Arithmetic with the edge cases of the dashboard's figures spelled out.

ANSI mode raises on division by zero, so every ratio is guarded explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_CLASSES = 6


def share_pct(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.when(
        whole != 0, part.cast("double") / whole.cast("double") * F.lit(100.0)
    )


def growth_pct(prev: Column, cur: Column) -> Column:
    """Percentage change from ``prev`` to ``cur``.

    NULL ``prev`` or ``cur`` gives 0.  A zero ``prev`` gives 0, +Infinity or
    -Infinity by the sign of ``cur``.  Otherwise ``(cur / prev - 1) * 100``.
    """
    inf = F.lit(float("inf"))
    return (
        F.when(prev.isNull() | cur.isNull(), F.lit(0.0))
        .when((prev == 0) & (cur == 0), F.lit(0.0))
        .when((prev == 0) & (cur > 0), inf)
        .when(prev == 0, -inf)
        .otherwise((cur.cast("double") / prev.cast("double") - F.lit(1.0)) * F.lit(100.0))
    )


def value_class(total: Column, lo: Column, hi: Column, classes: int = NUM_CLASSES) -> Column:
    """Equal-width class 1..``classes`` of ``total`` between ``lo`` and ``hi``.

    Class c holds ``lo + (c-1)w <= total < lo + cw`` with ``w = (hi-lo)/classes``;
    ``hi`` itself falls in the last class and ``lo == hi`` puts everything in
    class 1.  The test ``classes*(total-lo) >= k*(hi-lo)`` is evaluated in
    decimal, so no boundary is lost to rounding.
    """
    span = hi - lo
    scaled = (total - lo) * F.lit(classes)
    passed = [F.when(scaled >= span * F.lit(k), 1).otherwise(0) for k in range(1, classes)]
    above = passed[0]
    for p in passed[1:]:
        above = above + p
    return F.when(span == 0, F.lit(1)).otherwise(F.lit(1) + above).cast("int")


def format_currency(value: Column) -> Column:
    """``$`` plus the value with comma thousands separators and two decimals.

    ``1234.5`` gives ``$1,234.50`` and ``-1234567.8`` gives ``$-1,234,567.80``.
    """
    return F.concat(F.lit("$"), F.format_number(value, 2))
