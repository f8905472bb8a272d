"""Small hand-built sheet tables with the awkward rows the reports must handle.

All partner and product names and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tradeflow.sources.sheets import EXPORT, IMPORT, sheet_schema

YEARS = tuple(range(2013, 2023))
PRODUCT_CODES = {"Whole": "090610", "Ground": "090620", "Buds": "090700"}
PUBLISHED = dt.datetime(2024, 1, 1, 12, 0, 0)

# partner, product, values for 2019..2022 (earlier years blank).  The spaces
# inside labels are deliberate.
EXPORT_ROWS = [
    ("World", "Whole", [115, 205, 55, 170]),
    (" World", "Ground", [40, 40, 60, 40]),
    ("India", "Whole", [100, 150, None, 75]),
    ("India", "Ground", [0, 0, 20, 0]),
    ("India ", "Whole", [10, 10, 10, 10]),
    ("Japan", "Whole", [None, 40, 40, 80]),
    ("Korea, Republic of", "Ground", [40, 40, 40, 40]),
    ("Chile", "Ground", [None, None, None, None]),
    (None, "Whole", [5, 5, 5, 5]),
    ("Peru", None, [1, 2, 3, 4]),
]
IMPORT_ROWS = [
    ("World", "Whole", [30, 60, 90, 50]),
    ("China", "Whole", [20, 40, 60, 50]),
    ("India", "Whole", [10, 20, 30, None]),
    ("China", "Buds", [1, 1, 1, 1]),
]


def _cells(late):
    return [None] * 6 + [None if v is None else Decimal(v) for v in late]


def sheet_tuples(rows, source_file="landing/xland/tm_09_0.xlsx", reporter="Xland",
                 published=PUBLISHED, first_row=2, product_code=None):
    out = []
    for i, (partner, product, late) in enumerate(rows):
        code = product_code if product_code is not None else PRODUCT_CODES.get(product)
        out.append((source_file, first_row + i, reporter, partner, code, product, *_cells(late), published))
    return out


def write_sheets(spark, folder, export_rows=EXPORT_ROWS, import_rows=IMPORT_ROWS, **kw):
    """Write both sheet tables under ``folder`` and return it."""
    spark.createDataFrame(sheet_tuples(export_rows, **kw), sheet_schema(EXPORT)).write.mode(
        "overwrite"
    ).parquet(f"{folder}/{EXPORT.table}.parquet")
    spark.createDataFrame(sheet_tuples(import_rows, **kw), sheet_schema(IMPORT)).write.mode(
        "overwrite"
    ).parquet(f"{folder}/{IMPORT.table}.parquet")
    return folder
