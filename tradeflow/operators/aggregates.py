"""Totals over wide trade rows.

Each aggregate groups the wide rows once, summing all year columns side by
side, so the shuffle carries one partially aggregated row per group and map
task rather than one per group, year and task.  Long ``(year, total)`` rows
are produced from the aggregated result only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.operators.reshape import held_years, row_total
from tradeflow.sources.sheets import VALUE_PREFIX, year_columns

TOTAL = T.DecimalType(30, 2)


def zero() -> Column:
    return F.lit(0).cast(TOTAL)


def sum_years(wide: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of ``keys``, the sum of each year column and the years that any row's file holds.

    A year whose cells are all blank sums to NULL; callers that want 0 wrap
    the column in ``coalesce``.  Without any year column there are no rows,
    only the usual columns.
    """
    if not year_columns(wide):
        return wide.select(*keys, "held", F.lit(None).cast(TOTAL).alias(f"{VALUE_PREFIX}0000")).where(F.lit(False))
    aggs = [F.sum(c).cast(TOTAL).alias(c) for _, c in year_columns(wide)]
    return wide.groupBy(*keys).agg(F.bit_or("held").alias("held"), *aggs)


def explode_years(wide: DataFrame, keys: Sequence[str], cells, years=None) -> DataFrame:
    """Turn per-year expressions into long rows.

    ``cells(year, column)`` returns ``{name: expression}`` for one year, where
    ``column`` is the year's column in ``wide`` (or None when ``years`` is given
    explicitly).  The expressions are projected once into their own columns
    before ``inline`` reads them, which keeps generated code small even when
    a group total feeds every year.  The output holds ``keys``, ``year`` and
    the named columns, for the years that ``held`` has where ``wide`` has that column.
    """
    pairs = [(y, None) for y in years] if years is not None else year_columns(wide)
    projected = []
    structs = []
    for y, c in pairs:
        fields = [F.lit(y).alias("year")]
        for name, expr in cells(y, c).items():
            tmp = f"__{name}_{y}"
            projected.append(expr.alias(tmp))
            fields.append(F.col(tmp).alias(name))
        structs.append(F.struct(*fields))
    if "held" not in wide.columns:
        return wide.select(*keys, *projected).select(*keys, F.inline(F.array(*structs)))
    return held_years(wide.select(*keys, "held", *projected).select(*keys, "held", F.inline(F.array(*structs))))


def yearly_totals(wide: DataFrame, keys: Sequence[str], name: str = "total") -> DataFrame:
    """``keys``, ``year``, ``name``: the sum of non-blank cells, 0 when none."""
    summed = sum_years(wide, keys)
    return explode_years(
        summed, keys, lambda y, c: {name: F.coalesce(F.col(c), zero())}
    )


def period_totals(wide: DataFrame, keys: Sequence[str], name: str = "total") -> DataFrame:
    """Per group of ``keys``, the sum of every non-blank cell over all years."""
    return wide.groupBy(*keys).agg(
        F.coalesce(F.sum(row_total(wide)), zero()).cast(TOTAL).alias(name)
    )


def dedupe_copies(wide: DataFrame) -> DataFrame:
    """Keep one of each set of copies of a sheet row (same flow, file and row).

    Copies are identical in every column, so which one survives is immaterial.
    """
    return wide.dropDuplicates(["flow", "source_file", "sheet_row"])
