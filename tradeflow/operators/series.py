"""Year-over-year series computed inside one aggregated wide row.

After a series is summed per year (one wide row per series), its shares,
carried-forward values and growth rates are plain column arithmetic over the
neighbouring year columns: no window, no sort and no second shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.numbers import growth_pct, share_pct
from tradeflow.operators.aggregates import TOTAL, explode_years, sum_years, zero
from tradeflow.sources.sheets import year_columns


def _sum_cols(cols: Sequence[Column]) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def shares_by_year(wide: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, ``year``, ``total``, ``share_pct``.

    ``share_pct`` is the year's total as a percentage of the group's total over
    all years, NULL when that total is 0.
    """
    summed = sum_years(wide, keys)
    cols = year_columns(summed)
    filled = [F.coalesce(F.col(c), zero()).alias(c) for _, c in cols]
    grand = _sum_cols([F.col(c) for _, c in cols]).cast(TOTAL).alias("__grand")
    with_grand = summed.select(*keys, "held", *filled).select(*keys, "held", *[c for _, c in cols], grand)
    return explode_years(
        with_grand,
        keys,
        lambda y, c: {"total": F.col(c), "share_pct": share_pct(F.col(c), F.col("__grand"))},
    )


def carried(values: Sequence[Column]) -> list[Column]:
    """For each position, the latest non-NULL value at or before it."""
    return [F.coalesce(*reversed(values[: i + 1])) for i in range(len(values))]


def growth_steps(summed: DataFrame, carry: bool = True) -> dict[str, tuple[Column, Column]]:
    """Per year column of an aggregated wide frame, the two values its growth compares.

    With ``carry`` a blank year takes the latest earlier value, so
    ``100, 150, NULL, 75`` grows by ``0, 50, 0, -50``.  Without it a blank on
    either side gives 0: ``0, 50, 0, 0``.  The first year has nothing before it.
    """
    columns = [c for _, c in year_columns(summed)]
    values = [F.col(c) for c in columns]
    values = carried(values) if carry else values
    return dict(zip(columns, zip([F.lit(None).cast(TOTAL), *values], values)))


def growth_series(wide: DataFrame, keys: Sequence[str], carry: bool = True) -> DataFrame:
    """``keys``, ``year``, ``value`` (NULL when all blank), ``growth_pct``."""
    summed = sum_years(wide, keys)
    steps = growth_steps(summed, carry=carry)
    rows = explode_years(
        summed, keys, lambda y, c: {"value": F.col(c), "before": steps[c][0], "now": steps[c][1]}
    )
    return rows.select(*keys, "year", "value", growth_pct(F.col("before"), F.col("now")).alias("growth_pct"))


def totals_growth(wide: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, ``year``, ``total`` (0 when blank) and its growth over the year before."""
    summed = sum_years(wide, keys)
    cols = year_columns(summed)
    filled = [F.coalesce(F.col(c), zero()) for _, c in cols]
    growth = {
        c: growth_pct(filled[i - 1] if i > 0 else F.lit(None), filled[i])
        for i, (_, c) in enumerate(cols)
    }
    by_col = {c: filled[i] for i, (_, c) in enumerate(cols)}
    return explode_years(
        summed,
        keys,
        lambda y, c: {"total": by_col[c], "growth_pct": growth[c]},
    )
