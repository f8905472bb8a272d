"""Long trade rows and the selections the dashboard applies to them.

A long row is one sheet row's cell for one year::

    flow, reporter, source_file, sheet_row, partner, product, year, value

Blank cells stay NULL and repeated sheet rows give their rows again.  The
filters run on the wide rows before the years are unpivoted wherever they do
not depend on the year, so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.text import AGGREGATE_LABEL
from tradeflow.operators import filters
from tradeflow.operators.reshape import LONG_COLUMNS, long_rows
from tradeflow.sources.sheets import sheet_spec, trade_sheets

DEFAULT_YEAR = 2022


def _long(wide: DataFrame) -> DataFrame:
    return long_rows(wide, LONG_COLUMNS).select(*LONG_COLUMNS, "year", "value")


def trade_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every long trade row of both flows."""
    return _long(trade_sheets(spark, data_dir))


def filter_flow(spark: SparkSession, data_dir: str, flow: str = "export") -> DataFrame:
    """The long rows of one flow; a flow other than export or import is an error.

    Only that flow's sheet table is scanned.
    """
    spec = sheet_spec(flow)
    return _long(trade_sheets(spark, data_dir, flows=(spec.flow,)))


def filter_products(spark: SparkSession, data_dir: str, products=None) -> DataFrame:
    """Long rows of the selected products, matched exactly (``None`` keeps all)."""
    return _long(filters.filter_products(trade_sheets(spark, data_dir), products))


def filter_partners(spark: SparkSession, data_dir: str, partners=None, products=None) -> DataFrame:
    """Long rows of the selected raw partner labels and products (``None``: no filter)."""
    return _long(filters.filter_partners(trade_sheets(spark, data_dir), partners, products))


def filter_year(spark: SparkSession, data_dir: str, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """Long rows of one year, blank cells included; ``None`` keeps all years.

    Only that year's value column is read.
    """
    return filters.filter_year(_long(trade_sheets(spark, data_dir, year=year)), year)


def exclude_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long rows without the sheets' World lines; rows with no partner are kept."""
    return _long(filters.exclude_aggregate(trade_sheets(spark, data_dir)))


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long rows that name a partner; blank labels, values and products may be missing."""
    return _long(filters.drop_missing_keys(trade_sheets(spark, data_dir), ["partner"]))


def country_rows(spark: SparkSession, data_dir: str, flow: str = "export", products=None) -> DataFrame:
    """The map's input: one flow's long rows keyed by cleaned country name.

    World lines and rows without a partner are dropped, then the selected
    products kept (``None`` keeps all).
    """
    spec = sheet_spec(flow)
    wide = filters.with_country(trade_sheets(spark, data_dir, flows=(spec.flow,)))
    wide = wide.where(F.col("country").isNotNull() & (F.col("country") != AGGREGATE_LABEL))
    wide = filters.filter_products(wide, products)
    keys = ["flow", "reporter", "country", "product"]
    return long_rows(wide, keys).select(*keys, "year", "value")


def product_year_rows(
    spark: SparkSession, data_dir: str, products=None, year: int | None = DEFAULT_YEAR
) -> DataFrame:
    """Unaggregated rows of the selected products in one year, without World lines."""
    wide = filters.filter_products(
        filters.exclude_aggregate(trade_sheets(spark, data_dir, year=year)), products
    )
    return filters.filter_year(_long(wide), year)


def partner_year_rows(
    spark: SparkSession,
    data_dir: str,
    partners=None,
    products=None,
    year: int | None = DEFAULT_YEAR,
) -> DataFrame:
    """Unaggregated rows of the selected partners and products in one year, without World lines."""
    wide = filters.filter_partners(
        filters.exclude_aggregate(trade_sheets(spark, data_dir, year=year)), partners, products
    )
    return filters.filter_year(_long(wide), year)
