"""Column expressions shared by the operators."""

from tradeflow.functions.text import WHITE_SPACE, is_aggregate, strip_space
from tradeflow.functions.numbers import (
    format_currency,
    growth_pct,
    share_pct,
    value_class,
)
from tradeflow.functions.years import header_year, year_of_header

__all__ = [
    "WHITE_SPACE",
    "format_currency",
    "growth_pct",
    "header_year",
    "is_aggregate",
    "share_pct",
    "strip_space",
    "value_class",
    "year_of_header",
]
