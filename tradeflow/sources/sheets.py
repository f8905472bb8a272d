"""The two trade sheets of a workbook, read as Spark tables.

An export sheet lists importing partners (``importers``) and an import sheet
lists supplying partners (``exporters``); both carry one value column per
year.  :func:`normalize_sheet` maps either layout onto one *wide trade row*::

    flow, source_file, sheet_row, reporter, partner, product_code, product,
    published_at, held, value_2013 ... value_2022

``held`` has a bit for each year that the row's file has a column for (see
:func:`holds`), which tells a blank cell from a year that the file doesn't cover.

Keeping the years as columns is deliberate: every aggregate sums the ten year
columns in a single ``groupBy`` (partially aggregated before the shuffle), and
only the small aggregated result is turned into long ``(year, value)`` rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.years import header_year

VALUE = T.DecimalType(20, 2)
DEFAULT_YEARS = tuple(range(2013, 2023))
VALUE_PREFIX = "value_"

ABSENT = "-92233720368547758.08"
"""Stands in for the cells of a year that a landed file has no column for, until they are told from blanks."""


@dataclass(frozen=True)
class SheetSpec:
    """How one sheet layout names its columns."""

    flow: str
    table: str
    partner_column: str
    value_marker: str

    def value_header(self, year: int) -> str:
        return f"{self.value_marker}_in_{year}"


EXPORT = SheetSpec("export", "export_sheet_rows", "importers", "exported_value")
IMPORT = SheetSpec("import", "import_sheet_rows", "exporters", "imported_value")
FLOWS = {"export": EXPORT, "import": IMPORT}


def sheet_spec(flow: str) -> SheetSpec:
    """The layout of a flow; anything but ``export`` or ``import`` is an error."""
    try:
        return FLOWS[flow]
    except (KeyError, TypeError):
        raise ValueError(f"flow must be 'export' or 'import', not {flow!r}") from None


def sheet_schema(spec: SheetSpec, years=DEFAULT_YEARS) -> T.StructType:
    """Declared schema of a sheet table, so reads never infer types."""
    fields = [
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("reporter", T.StringType()),
        T.StructField(spec.partner_column, T.StringType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("product_description", T.StringType()),
    ]
    fields += [T.StructField(spec.value_header(y), VALUE) for y in years]
    fields.append(T.StructField("published_at", T.TimestampType()))
    return T.StructType(fields)


def landed_schema(spark: SparkSession, path: str, spec: SheetSpec, glob: str = "*") -> T.StructType:
    """The declared key columns and every value column that any file of the table at ``path`` has.

    Files may cover different years.  ``glob`` limits the files in a folder by name.
    """
    keys = {field.name: field for field in sheet_schema(spec, years=())}
    landed = spark.read.option("pathGlobFilter", glob).option("mergeSchema", "true").parquet(path).schema
    fields = [
        keys.get(field.name, field)
        for field in landed
        if field.name in keys or spec.value_marker in field.name.lower()
    ]
    missing = [field for name, field in keys.items() if name not in landed.names]
    return T.StructType(fields + missing)


def with_absent_marked(schema: T.StructType, spec: SheetSpec) -> T.StructType:
    """Have files without one of the value columns read as :data:`ABSENT` there, instead of NULL.

    Spark takes what a column reads as in files older than the column from the
    field's metadata, as it does for columns that ALTER TABLE added with a default.
    """
    return T.StructType(
        [
            T.StructField(f.name, VALUE, metadata={"EXISTS_DEFAULT": ABSENT})
            if spec.value_marker in f.name.lower()
            else f
            for f in schema
        ]
    )


def holds(year: int) -> Column:
    """Whether a wide row's file has a column for ``year``."""
    return F.getbit("held", F.lit(year % 64)) == 1


def year_bits(years) -> int:
    """``held`` for these years."""
    bits = sum(1 << (year % 64) for year in set(years))
    return bits - (1 << 64) if bits >> 63 else bits


def read_sheet(spark: SparkSession, path: str, spec: SheetSpec, year: int | None = None) -> DataFrame:
    """Read one sheet table from Parquet, with the years that its headers name.

    With ``year`` only that year's column is asked for, under its usual name, and no
    header is looked at.
    """
    if year is not None:
        return spark.read.schema(with_absent_marked(sheet_schema(spec, [year]), spec)).parquet(path)
    return spark.read.schema(landed_schema(spark, path, spec)).parquet(path)


def read_landed(spark: SparkSession, path: str, spec: SheetSpec, year: int | None = None) -> DataFrame:
    """As :func:`read_sheet`, with absent years marked for :func:`normalize_sheet`.

    A single file has all the columns that its table has, so nothing is marked there.
    """
    raw = read_sheet(spark, path, spec, year)
    if year is not None or len(raw.inputFiles()) < 2:
        return raw
    return spark.read.schema(with_absent_marked(raw.schema, spec)).parquet(path)


def value_columns(columns, marker: str, strict: bool = False) -> list[tuple[int, str]]:
    """``(year, header)`` for every header that marks a value column.

    A header marks a value when it contains ``marker`` case-insensitively.  Its
    year is the first run of four digits.  Headers without a year are skipped,
    or rejected when ``strict`` is set.
    """
    found = []
    for name in columns:
        if marker.lower() not in name.lower():
            continue
        year = header_year(name)
        if year is None:
            if strict:
                raise ValueError(f"value column {name!r} names no year")
            continue
        found.append((year, name))
    return found


def normalize_sheet(raw: DataFrame, spec: SheetSpec, years=None, strict: bool = False) -> DataFrame:
    """Map a sheet table onto the wide trade row described in the module doc.

    ``years`` is an optional ``(lo, hi)`` range; by default every year found in
    the headers is kept.
    """
    cols = value_columns(raw.columns, spec.value_marker, strict=strict)
    if years is not None:
        lo, hi = years
        cols = [(y, c) for y, c in cols if lo <= y <= hi]
    seen = set()
    picked = []
    for y, c in sorted(cols):
        if y not in seen:
            seen.add(y)
            picked.append((y, c))
    cells = [(y, F.col("`" + c.replace("`", "``") + "`").cast(VALUE), raw.schema[c].metadata) for y, c in picked]
    held = F.lit(year_bits(y for y, _, marked in cells if not marked)).cast("long")
    values = []
    for y, cell, marked in cells:
        if marked:
            absent = cell.eqNullSafe(F.lit(ABSENT).cast(VALUE))
            held = held.bitwiseOR(F.when(absent, 0).otherwise(year_bits([y])))
            cell = F.when(~absent, cell)
        values.append(cell.alias(f"{VALUE_PREFIX}{y}"))
    return raw.select(
        F.lit(spec.flow).alias("flow"),
        F.col("source_file"),
        F.col("sheet_row"),
        F.col("reporter"),
        F.col(spec.partner_column).alias("partner"),
        F.col("product_code"),
        F.col("product_description").alias("product"),
        F.col("published_at"),
        held.alias("held"),
        *values,
    )


def trade_sheets(
    spark: SparkSession,
    data_dir: str,
    flows=("export", "import"),
    years=None,
    year: int | None = None,
) -> DataFrame:
    """Both sheet tables of ``data_dir`` as wide trade rows, one flow after the other.

    ``years=(lo, hi)`` limits the years; ``year`` takes a single one without looking
    at any header.

    A filter on ``flow`` removes the other table's scan altogether, since the
    flow is a literal in each branch of the union.
    """
    parts = []
    for flow in flows:
        spec = sheet_spec(flow)
        raw = read_landed(spark, f"{data_dir}/{spec.table}.parquet", spec, year)
        parts.append(normalize_sheet(raw, spec, years=years))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


_YEAR_COLUMN = re.compile(rf"^{VALUE_PREFIX}([0-9]{{4}})$")


def year_columns(df: DataFrame) -> list[tuple[int, str]]:
    """``(year, column)`` pairs of a wide trade frame, in year order."""
    out = []
    for name in df.columns:
        m = _YEAR_COLUMN.match(name)
        if m:
            out.append((int(m.group(1)), name))
    return sorted(out)
