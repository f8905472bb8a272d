"""Row selections over wide trade rows or long trade rows.

Every selection accepts ``None`` (no filter), a single string, or an iterable
of values.  An empty iterable matches nothing, and a ``None`` entry matches
NULL values, which Spark's ``isin`` alone would never do.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.text import AGGREGATE_LABEL, is_aggregate, strip_space
from tradeflow.sources.sheets import sheet_spec


def as_list(values) -> list | None:
    """A selection as a list: ``None`` stays ``None``, a string becomes a list of one."""
    if values is None:
        return None
    if isinstance(values, str):
        return [values]
    if isinstance(values, Iterable):
        return list(values)
    return [values]


def matches(column: str, values) -> Column:
    """Predicate for ``column`` being one of ``values`` (see module doc)."""
    wanted = as_list(values)
    if wanted is None:
        return F.lit(True)
    present = [v for v in wanted if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if len(present) < len(wanted):
        cond = cond | F.col(column).isNull()
    return cond


def filter_flow(df: DataFrame, flow: str) -> DataFrame:
    """Keep exports or imports; any other flow is rejected."""
    spec = sheet_spec(flow)
    return df.where(F.col("flow") == spec.flow)


def filter_products(df: DataFrame, products) -> DataFrame:
    """Keep rows whose product is one of ``products``, matched exactly."""
    return df.where(matches("product", products))


def filter_partners(df: DataFrame, partners, products=None) -> DataFrame:
    """Keep rows of the given raw partner labels and, optionally, products."""
    return df.where(matches("partner", partners) & matches("product", products))


def filter_year(df: DataFrame, year: int | None) -> DataFrame:
    """Keep long rows of one year; ``None`` keeps every year."""
    if year is None:
        return df
    return df.where(F.col("year") == F.lit(int(year)))


def exclude_aggregate(df: DataFrame, label: str = AGGREGATE_LABEL) -> DataFrame:
    """Drop the sheet's aggregate lines; rows with no partner are kept."""
    return df.where(~is_aggregate("partner", label))


def drop_missing_keys(df: DataFrame, keys=("partner",)) -> DataFrame:
    """Drop rows where any of ``keys`` is NULL; blank labels are not NULL."""
    return df.na.drop(subset=list(keys))


def with_country(df: DataFrame) -> DataFrame:
    """Add ``country``: the partner label without surrounding white space."""
    return df.withColumn("country", strip_space("partner"))
