"""Overview panel: how much was traded each year, and how it splits.

All reports here group the wide sheet rows once per (flow, reporter[, product])
and derive per-year figures inside the aggregated row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.numbers import share_pct
from tradeflow.operators.aggregates import TOTAL, explode_years, yearly_totals, zero
from tradeflow.operators.filters import exclude_aggregate
from tradeflow.operators.series import shares_by_year, totals_growth
from tradeflow.sources.sheets import trade_sheets, year_columns

FLOW_REPORTER = ["flow", "reporter"]


def _rows(spark: SparkSession, data_dir: str, include_aggregate: bool, years=None) -> DataFrame:
    wide = trade_sheets(spark, data_dir, years=years)
    return wide if include_aggregate else exclude_aggregate(wide)


def total_by_year(
    spark: SparkSession, data_dir: str, include_aggregate: bool = False, years=None
) -> DataFrame:
    """Yearly total per flow and reporter, without the sheets' World lines.

    Rows with no partner or product still count; a NULL reporter is a group.
    ``include_aggregate`` counts the World lines too, as the overview does;
    ``years=(lo, hi)`` limits the years (all years found by default).
    """
    wide = _rows(spark, data_dir, include_aggregate, years)
    return yearly_totals(wide, FLOW_REPORTER).select("flow", "reporter", "year", "total")


def share_by_year(
    spark: SparkSession, data_dir: str, include_aggregate: bool = False, years=None
) -> DataFrame:
    """Each year's share of its flow and reporter's all-years total, without World lines.

    The share is NULL, never NaN or infinite, when the all-years total is 0.
    ``include_aggregate`` counts the World lines too; ``years=(lo, hi)``
    limits the period the shares are taken of.
    """
    wide = _rows(spark, data_dir, include_aggregate, years)
    return shares_by_year(wide, FLOW_REPORTER).select(
        "flow", "reporter", "year", "total", "share_pct"
    )


def overview_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview's yearly totals and shares, counting every row as the panel does.

    World lines are included here, exactly like the dashboard's first panel,
    which runs before they are removed.
    """
    return share_by_year(spark, data_dir, include_aggregate=True)


def _flow_sums(wide: DataFrame) -> tuple[DataFrame, list[int]]:
    """Per reporter: the years held and the yearly sums of each flow, side by side."""
    cols = year_columns(wide)
    aggs = []
    for flow in ("export", "import"):
        is_flow = F.col("flow") == flow
        aggs.append(F.bit_or(F.when(is_flow, F.col("held"))).alias(f"{flow}_held"))
        aggs += [
            F.sum(F.when(is_flow, F.col(c))).cast(TOTAL).alias(f"{flow}_{y}") for y, c in cols
        ]
    return wide.groupBy("reporter").agg(F.bit_or("held").alias("held"), *aggs), [y for y, _ in cols]


def flows_by_year(
    spark: SparkSession, data_dir: str, include_aggregate: bool = False, years=None
) -> DataFrame:
    """Export and import totals and shares side by side, per reporter and year.

    A flow without rows of the reporter leaves its columns NULL, as does a year that it doesn't cover.
    ``include_aggregate`` counts the World lines too; ``years=(lo, hi)``
    limits the period.
    """
    wide = _rows(spark, data_dir, include_aggregate, years)
    sums, years = _flow_sums(wide)
    filled = []
    for flow in ("export", "import"):
        filled += [
            F.when(
                F.getbit(f"{flow}_held", F.lit(y % 64)) == 1, F.coalesce(F.col(f"{flow}_{y}"), zero())
            ).alias(f"{flow}_{y}")
            for y in years
        ]
    grands = []
    for flow in ("export", "import"):
        g = zero()
        for y in years:
            g = g + F.coalesce(F.col(f"{flow}_{y}"), zero())
        grands.append(g.cast(TOTAL).alias(f"{flow}_grand"))
    step = sums.select("reporter", "held", *filled).select("*", *grands)
    return explode_years(
        step,
        ["reporter"],
        lambda y, _: {
            "export_total": F.col(f"export_{y}"),
            "import_total": F.col(f"import_{y}"),
            "export_share_pct": share_pct(F.col(f"export_{y}"), F.col("export_grand")),
            "import_share_pct": share_pct(F.col(f"import_{y}"), F.col("import_grand")),
        },
        years=years,
    )


def trade_balance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports minus imports per reporter and year, without World lines.

    A flow in which the reporter has no rows contributes 0.
    """
    wide = exclude_aggregate(trade_sheets(spark, data_dir))
    sums, years = _flow_sums(wide)

    def cells(y, _):
        ex = F.coalesce(F.col(f"export_{y}"), zero())
        im = F.coalesce(F.col(f"import_{y}"), zero())
        return {"export_total": ex, "import_total": im, "balance": ex - im}

    return explode_years(sums, ["reporter"], cells, years=years)


def growth_of_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change of each reporter's yearly flow totals, without World lines.

    The first year gives 0; a zero previous total gives 0 or a signed infinity.
    """
    wide = exclude_aggregate(trade_sheets(spark, data_dir))
    return totals_growth(wide, FLOW_REPORTER).select(
        "flow", "reporter", "year", "total", "growth_pct"
    )


def total_by_year_product(
    spark: SparkSession, data_dir: str, include_aggregate: bool = False
) -> DataFrame:
    """Yearly total per flow, reporter and raw product label, without World lines.

    Rows with no product are left out; rows with no partner count.
    ``include_aggregate`` counts the World lines too.
    """
    wide = _rows(spark, data_dir, include_aggregate).where(F.col("product").isNotNull())
    return yearly_totals(wide, ["flow", "reporter", "product"]).select(
        "flow", "reporter", "product", "year", "total"
    )


def overview_product_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview's product chart data: yearly totals per product, World lines included."""
    return total_by_year_product(spark, data_dir, include_aggregate=True)


def product_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's share of its flow and reporter's total in each year, without World lines.

    The window runs over already aggregated rows, one per product, so a group
    is bounded by the product catalogue rather than by the data volume.
    """
    totals = total_by_year_product(spark, data_dir)
    whole = F.sum("total").over(Window.partitionBy("flow", "reporter", "year"))
    return totals.select(
        "flow", "reporter", "product", "year", "total",
        share_pct(F.col("total"), whole).alias("share_pct"),
    )


__all__ = [
    "flows_by_year",
    "growth_of_yearly_totals",
    "overview_by_year",
    "overview_product_breakdown",
    "product_share_by_year",
    "share_by_year",
    "total_by_year",
    "total_by_year_product",
    "trade_balance_by_year",
]
