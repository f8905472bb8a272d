"""Batch ingest of the landed sheet tables into the long trade table.

The long trade table has one row per distinct sheet row and year::

    flow, source_file, sheet_row, year, reporter, partner, product_code,
    product, value, published_at

and is stored partitioned by flow and year.  Each run records the source
files it loaded; a rerun skips them, so it adds no duplicates.  Rows carry
the ``load_id`` of the run that wrote them and the table is read through the
list of committed loads, so a run that dies between writing rows and
recording its files leaves nothing visible and is simply redone.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.years import year_of_header
from tradeflow.operators import reshape
from tradeflow.operators.aggregates import TOTAL, dedupe_copies
from tradeflow.operators.reshape import long_rows, row_total
from tradeflow.sources.sheets import (
    EXPORT,
    FLOWS,
    normalize_sheet,
    read_sheet,
    sheet_spec,
    trade_sheets,
    year_columns,
)
from tradeflow.workspace import new_job_dir, open_partitions

LONG_TABLE_COLUMNS = [
    "flow", "source_file", "sheet_row", "year", "reporter", "partner",
    "product_code", "product", "value", "published_at",
]
LONG_TABLE_SCHEMA = (
    "flow string, source_file string, sheet_row int, year int, reporter string, partner string, "
    "product_code string, product string, value decimal(20,2), published_at timestamp"
)
LONG_KEYS = ["flow", "source_file", "sheet_row", "reporter", "partner",
             "product_code", "product", "published_at"]


def strict_sheets(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Each sheet table as wide rows; a value column without a year is an error.

    They stay apart, so that neither gets rows for years that only the other has.
    """
    return [
        normalize_sheet(read_sheet(spark, f"{data_dir}/{spec.table}.parquet", spec), spec, strict=True)
        for spec in FLOWS.values()
    ]


def to_long_table(wide: DataFrame) -> DataFrame:
    """Wide sheet rows to long-table rows, one per distinct sheet row and year."""
    # Hardly any rows are copies, so looking for them before the shuffle would only sort the rows twice.
    return long_rows(dedupe_copies(wide.repartition("source_file", "sheet_row")), LONG_KEYS).select(*LONG_TABLE_COLUMNS)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_long_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of a long trade table written by :func:`load_long_table`."""
    loads = spark.read.schema("load_id string").parquet(f"{table_dir}/loaded_files").distinct()
    rows = spark.read.schema(f"{LONG_TABLE_SCHEMA}, load_id string").parquet(f"{table_dir}/rows")
    return rows.join(loads, "load_id", "left_semi").select(*LONG_TABLE_COLUMNS)


def load_long_table(spark: SparkSession, wide: DataFrame, table_dir: str) -> str:
    """Append the not yet loaded source files of ``wide`` to the long table.

    Returns this run's load id.  Files already recorded as loaded are skipped
    with an anti-join on (flow, source_file).
    """
    load_id = uuid.uuid4().hex
    loaded = _read_or_none(spark, f"{table_dir}/loaded_files")
    if loaded is not None:
        done = loaded.select("flow", "source_file").distinct()
        wide = wide.join(done, ["flow", "source_file"], "left_anti")
    rows = to_long_table(wide).withColumn("load_id", F.lit(load_id))
    with open_partitions(spark, len(FLOWS) * len(year_columns(wide))):
        rows.write.mode("append").partitionBy("flow", "year").parquet(f"{table_dir}/rows")
    files = (
        wide.select("flow", "source_file").distinct()
        .withColumn("load_id", F.lit(load_id))
        .withColumn("loaded_at", F.current_timestamp())
    )
    files.write.mode("append").parquet(f"{table_dir}/loaded_files")
    return load_id


def ingest_trade_workbooks(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load both sheets of every workbook into the long trade table and return it."""
    table_dir = table_dir or new_job_dir(spark, "trade")
    for wide in strict_sheets(spark, data_dir):
        load_long_table(spark, wide, table_dir)
    return read_long_table(spark, table_dir)


def row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sheet row with its total over all years, blanks skipped."""
    rows = dedupe_copies(trade_sheets(spark, data_dir))
    return rows.select(
        "flow", "source_file", "sheet_row", "partner", "product",
        row_total(rows).cast(TOTAL).alias("row_total"),
    )


def unpivot_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export sheet's year columns as rows, one per cell, blanks kept."""
    raw = read_sheet(spark, f"{data_dir}/{EXPORT.table}.parquet", EXPORT)
    return reshape.unpivot_years(raw, EXPORT).select(
        "source_file", "sheet_row", "importers", "product_description", "year", "value"
    )


def select_value_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export sheet's partner and product columns and its exported-value columns."""
    raw = read_sheet(spark, f"{data_dir}/{EXPORT.table}.parquet", EXPORT)
    return reshape.select_value_columns(raw, EXPORT)


def header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column header of both landed sheet tables: flow, header."""
    rows = []
    for spec in FLOWS.values():
        for name in spark.read.option("mergeSchema", "true").parquet(f"{data_dir}/{spec.table}.parquet").columns:
            rows.append((spec.flow, name))
    return spark.createDataFrame(rows, "flow string, header string")


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year of every header that holds four consecutive digits."""
    headers = header_rows(spark, data_dir).withColumn("year", year_of_header("header"))
    return headers.where(F.col("year").isNotNull())


def distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The years each non-empty flow covers, from its value-column headers, in order."""
    parts = []
    for flow in ("export", "import"):
        spec = sheet_spec(flow)
        raw = read_sheet(spark, f"{data_dir}/{spec.table}.parquet", spec)
        wide = normalize_sheet(raw, spec)
        years = [F.lit(y) for y, _ in year_columns(wide)]
        present = wide.select("flow").limit(1)
        parts.append(present.select("flow", F.explode(F.array(*years)).alias("year")))
    out = parts[0].unionByName(parts[1])
    return out.orderBy("flow", "year")
