"""Moving between the wide sheet layout and long ``(year, value)`` rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.sources.sheets import SheetSpec, value_columns, year_columns

def quoted(name: str) -> F.Column:
    """A column by its exact name, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


LONG_COLUMNS = (
    "flow",
    "reporter",
    "source_file",
    "sheet_row",
    "partner",
    "product",
)


def long_rows(
    wide: DataFrame,
    keys: Sequence[str] = LONG_COLUMNS,
    value: str = "value",
    blank_as_zero: bool = False,
) -> DataFrame:
    """One row per input row and year that its file holds: ``keys``, ``year``, ``value``.

    Blank cells stay NULL unless ``blank_as_zero`` is set.  The years are
    literals of an ``inline`` generator, so no header text is parsed per row.
    """
    cells = []
    for year, name in year_columns(wide):
        v = F.col(name)
        if blank_as_zero:
            v = F.coalesce(v, F.lit(0).cast(wide.schema[name].dataType))
        cells.append(F.struct(F.lit(year).alias("year"), v.alias(value)))
    if not cells:
        raise ValueError("the frame has no year columns")
    return held_years(wide.select(*keys, "held", F.inline(F.array(*cells))))


def held_years(rows: DataFrame) -> DataFrame:
    """Drop the ``held`` column, and the rows of years that it doesn't have."""
    return rows.where(F.getbit("held", F.col("year") % 64) == 1).drop("held")


def row_total(wide: DataFrame) -> F.Column:
    """Sum of a wide row's year cells with blanks skipped; 0 when all are blank."""
    cols = [F.coalesce(F.col(c), F.lit(0)) for _, c in year_columns(wide)]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def select_value_columns(sheet: DataFrame, spec: SheetSpec) -> DataFrame:
    """A sheet's partner and product columns followed by its value columns.

    Value columns are those whose header contains the sheet's marker
    (``exported_value`` or ``imported_value``), case-insensitively, kept in
    table order.
    """
    marker = spec.value_marker.lower()
    values = [c for c in sheet.columns if marker in c.lower()]
    return sheet.select(spec.partner_column, "product_description", *values)


def unpivot_years(
    sheet: DataFrame,
    spec: SheetSpec,
    ids: Sequence[str] = ("source_file", "sheet_row"),
) -> DataFrame:
    """One row per sheet row and value column: ``ids``, partner, product, year, value.

    Blank cells are kept as NULL and repeated rows give their rows again, so
    the output has exactly one row per input cell.
    """
    cols = value_columns(sheet.columns, spec.value_marker)
    if not cols:
        raise ValueError("the sheet has no value columns")
    cells = [F.struct(F.lit(y).alias("year"), quoted(c).alias("value")) for y, c in cols]
    return sheet.select(
        *ids, spec.partner_column, "product_description", F.inline(F.array(*cells))
    )


def pivot_products(
    long_totals: DataFrame,
    products: Sequence[str],
    index: Sequence[str] = ("flow", "reporter", "year"),
    value: str = "total",
) -> DataFrame:
    """One row per ``index`` with one column per product of ``products``, holding ``value``.

    Cells with no input row are NULL.  Tables can't have columns whose names differ only
    in case, so such a product's column gets a number: ``Bark``, then ``BARK (2)``.
    """
    taken, columns = {name.lower() for name in index}, []
    for product in dict.fromkeys(products):
        name, number = product, 1
        while name.lower() in taken:
            number += 1
            name = f"{product} ({number})"
        taken.add(name.lower())
        columns.append(F.max(F.when(F.col("product") == product, F.col(value))).alias(name))
    return long_totals.groupBy(*index).agg(*columns) if columns else long_totals.select(*index).distinct()


def unpivot_products(
    matrix: DataFrame,
    index: Sequence[str] = ("flow", "reporter", "year"),
    value: str = "value",
) -> DataFrame:
    """Turn a product cross-tab back into ``index``, ``product``, ``value`` rows.

    Holes in the cross-tab stay as NULL values.
    """
    products = [c for c in matrix.columns if c not in index]
    if not products:
        return matrix.select(*index, F.lit(None).cast("string").alias("product"),
                             F.lit(None).cast("decimal(30,2)").alias(value)).where(F.lit(False))
    cells = [
        F.struct(F.lit(p).alias("product"), quoted(p).alias(value)) for p in products
    ]
    return matrix.select(*index, F.inline(F.array(*cells)))
