"""Readers for the landed inputs: sheet tables, boundary documents, workbooks."""

from tradeflow.sources.sheets import (
    EXPORT,
    IMPORT,
    FLOWS,
    SheetSpec,
    normalize_sheet,
    read_sheet,
    sheet_schema,
    sheet_spec,
    trade_sheets,
    value_columns,
)

__all__ = [
    "EXPORT",
    "FLOWS",
    "IMPORT",
    "SheetSpec",
    "normalize_sheet",
    "read_sheet",
    "sheet_schema",
    "sheet_spec",
    "trade_sheets",
    "value_columns",
]
