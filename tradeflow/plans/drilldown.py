"""Drill-down panel: one partner's yearly values per product, growth and labels.

A series is one (flow, reporter, partner, product) with raw labels.  World
lines and rows without a partner or product are left out.  Every sheet row
carries all years, so each series has a value (possibly blank) for every year
and its growth is computed within its single aggregated wide row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.numbers import format_currency, growth_pct
from tradeflow.operators.aggregates import TOTAL, explode_years, sum_years, yearly_totals, zero
from tradeflow.operators.filters import as_list, exclude_aggregate, filter_partners, filter_products
from tradeflow.operators.reshape import pivot_products
from tradeflow.operators.series import growth_series, growth_steps
from tradeflow.sources.sheets import holds, trade_sheets, year_columns

SERIES = ["flow", "reporter", "partner", "product"]
DEFAULT_YEAR = 2022


def series_rows(spark: SparkSession, data_dir: str, years=None, partners=None, products=None) -> DataFrame:
    """Wide rows that belong to a series of the selected partners and products (``None``: all)."""
    wide = filter_partners(trade_sheets(spark, data_dir, years=years), partners, products)
    wide = wide.where(F.col("partner").isNotNull() & F.col("product").isNotNull())
    return exclude_aggregate(wide)


def growth_rates(
    spark: SparkSession, data_dir: str, years=None, partners=None, products=None
) -> DataFrame:
    """Year-on-year growth of every series, carrying the last known value over blanks.

    ``100, 150, NULL, 75`` gives ``0, 50, 0, -50``.  ``years=(lo, hi)`` limits
    the series; the first year kept has growth 0.
    """
    return growth_series(series_rows(spark, data_dir, years, partners, products), SERIES, carry=True).select(
        *SERIES, "year", "value", "growth_pct"
    )


def growth_rates_no_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year growth without carrying values; a blank on either side gives 0.

    ``100, 150, NULL, 75`` gives ``0, 50, 0, 0``.
    """
    return growth_series(series_rows(spark, data_dir), SERIES, carry=False).select(
        *SERIES, "year", "value", "growth_pct"
    )


def growth_for_year(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, partners=None, products=None
) -> DataFrame:
    """Growth of every series in one year, computed over the full series first.

    Growth in a year depends only on that year and earlier ones, so later
    year columns are not read.
    """
    series = growth_rates(spark, data_dir, (0, int(year)), partners, products)
    return series.where(F.col("year") == F.lit(int(year)))


def partner_drilldown(spark: SparkSession, data_dir: str, partners=None, products=None) -> DataFrame:
    """Every partner's drill-down: yearly total per product, dollar label and growth."""
    summed = sum_years(series_rows(spark, data_dir, None, partners, products), SERIES)
    steps = growth_steps(summed)
    rows = explode_years(
        summed,
        SERIES,
        lambda y, c: {"total": F.coalesce(F.col(c), zero()), "before": steps[c][0], "now": steps[c][1]},
    )
    return rows.select(
        *SERIES,
        "year",
        "total",
        format_currency(F.col("total")).alias("label"),
        growth_pct(F.col("before"), F.col("now")).alias("growth_pct"),
    )


def _latest_year(spark: SparkSession, data_dir: str, partners=None, products=None) -> DataFrame:
    """Per partner and product, the total of the latest year that any of the partner's rows has.

    A blank cell is a year too.  Each row only adds its own latest year's cell; where
    all files of a flow cover the same years, no other column is read.
    """
    rows = series_rows(spark, data_dir, None, partners, products)
    cells = [F.when(holds(y), F.struct(F.lit(y).alias("year"), F.col(c).alias("value"))) for y, c in year_columns(rows)]
    totals = (
        rows.select(*SERIES, F.coalesce(*reversed(cells)).alias("cell"))
        .groupBy(*SERIES, F.col("cell.year").alias("year"))
        .agg(F.coalesce(F.sum("cell.value").cast(TOTAL), zero()).alias("total"))
    )
    latest = F.max("year").over(Window.partitionBy("flow", "reporter", "partner"))
    return totals.withColumn("latest", latest).where("year = latest").drop("latest")


def latest_year_summary(spark: SparkSession, data_dir: str, partners=None, products=None) -> DataFrame:
    """For every partner, its latest year and the value per product in that year."""
    return _latest_year(spark, data_dir, partners, products).select(*SERIES, "year", "total")


def format_currency_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-year value per partner and product, labelled as a dollar amount."""
    return _latest_year(spark, data_dir).select(
        *SERIES, "year", "total", format_currency(F.col("total")).alias("label")
    )


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series values in one global order: flow, reporter, product, year, partner.

    A range-partitioned sort, so the order holds across output partitions.
    """
    summed = sum_years(series_rows(spark, data_dir), SERIES)
    rows = explode_years(summed, SERIES, lambda y, c: {"value": F.col(c)})
    order = ["flow", "reporter", "product", "year", "partner"]
    return rows.select(*order, "value").orderBy(*[F.col(c).asc_nulls_first() for c in order])


def partner_year_totals(spark: SparkSession, data_dir: str, partners=None, products=None) -> DataFrame:
    """Yearly totals per product over the selected partners and products, without World lines.

    ``None`` means no filter on that column; an empty list matches nothing.
    """
    wide = filter_partners(exclude_aggregate(trade_sheets(spark, data_dir)), partners, products)
    return yearly_totals(wide, ["flow", "reporter", "product"]).select(
        "flow", "reporter", "product", "year", "total"
    )


def pivot_product_totals(spark: SparkSession, data_dir: str, products=None) -> DataFrame:
    """Yearly product totals as a cross-tab, without World lines; see :func:`_cross_tab`."""
    return _cross_tab(exclude_aggregate(trade_sheets(spark, data_dir)), products)


def unpivot_product_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product cross-tabs turned back into long rows of year, product and value.

    Equal to the yearly totals per product; a hole in a cross-tab would
    stay NULL.
    """
    return pivot_product_totals(spark, data_dir).select(
        "flow", "reporter", "year", F.explode("totals").alias("product", "value")
    )


def _cross_tab(wide: DataFrame, products=None) -> DataFrame:
    """One row per flow, reporter and year with the total of each product.

    Selected products get a column each.  With ``None`` the products aren't known
    beforehand and may be many, so a row has the map ``totals`` from product to total.
    """
    wide = filter_products(wide.where(F.col("product").isNotNull()), products)
    totals = yearly_totals(wide, ["flow", "reporter", "product"])
    wanted = as_list(products)
    if wanted is not None:
        return pivot_products(totals, [product for product in wanted if product is not None])
    entries = F.collect_list(F.struct("product", "total"))
    return totals.groupBy("flow", "reporter", "year").agg(F.map_from_entries(entries).alias("totals"))


def product_matrix(
    spark: SparkSession,
    data_dir: str,
    products=None,
    include_aggregate: bool = True,
) -> DataFrame:
    """Year by product cross-tab of totals for the selected products (``None``: all); see :func:`_cross_tab`.

    World lines count, as they do in the overview panel's figures, unless
    ``include_aggregate`` is false.
    """
    wide = trade_sheets(spark, data_dir)
    if not include_aggregate:
        wide = exclude_aggregate(wide)
    return _cross_tab(wide, products)


def partner_matrix(spark: SparkSession, data_dir: str, partners=None, products=None) -> DataFrame:
    """Year by product cross-tab of totals over the selected partners, without World lines."""
    wide = filter_partners(exclude_aggregate(trade_sheets(spark, data_dir)), partners)
    return _cross_tab(wide, products)
