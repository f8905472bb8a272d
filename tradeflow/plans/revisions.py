"""Applying late workbook revisions: current table, totals and change lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.text import AGGREGATE_LABEL, strip_space
from tradeflow.operators.aggregates import yearly_totals
from tradeflow.operators.revisions import (
    MERGE_KEY,
    changed_values,
    current_rows,
    file_sums,
    latest_file_rows,
    merged_sheet_rows,
    revised_file_values,
)
from tradeflow.sources.buckets import latest_buckets, read_buckets, write_buckets
from tradeflow.sources.sheets import trade_sheets
from tradeflow.sources.workbooks import CODE_DIGITS, landed_workbooks, wide_rows
from tradeflow.workspace import new_job_dir

CURRENT_SCHEMA = (
    "flow string, reporter string, partner string, product_code string, year int, value decimal(30,2), "
    "source_file string, published_at timestamp"
)
DEFAULT_BUCKETS = 16
"""Into how many buckets a new current table is divided; an update rewrites those it has rows for."""
ROWS_A_TASK = 100_000
"""So many rows a task merges, however large a delivery is; sorting them takes some 60 MB of memory."""


def merge_into_current(
    sheets: DataFrame, table_dir: str, version: int | None = None, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Merge newly landed wide sheet rows into the current table at ``table_dir``.

    The table keeps the sheet rows that count for some year.  A delivery replaces
    only the keys and years that it holds, so years that it doesn't cover keep their
    values.  Rows of one file may come in several deliveries, or again.  ``version``
    is the update's number, by default the next one; repeating an update rebuilds it
    from the ones before.
    """
    spark = sheets.sparkSession
    key = [strip_space("partner") if name == "partner" else F.col(name) for name in MERGE_KEY]
    spread = F.xxhash64(*key)
    sheets = sheets.drop("product").withColumn("bucket", F.pmod(spread, F.lit(buckets)).cast("int"))
    stored = latest_buckets(spark, table_dir, version)
    touched = {row["bucket"]: row["count"] for row in sheets.groupBy("bucket").count().collect()}
    if not touched:
        return
    if version is None:
        version = max(stored.values(), default=-1) + 1
    old = read_buckets(spark, table_dir, {bucket: stored[bucket] for bucket in touched.keys() & stored.keys()})
    rows = sheets if old is None else sheets.unionByName(old, allowMissingColumns=True)
    tasks = (sum(touched.values()) + (0 if old is None else old.count())) // ROWS_A_TASK
    # Spark shares out what is small by itself, but merges larger parts than fit in memory.
    number = [tasks] if tasks > spark.sparkContext.defaultParallelism else []
    # One shuffle serves both the merge, by key, and the files, by bucket.
    rows = rows.withColumn("spread", spread).repartitionByRange(*number, "bucket", "spread")
    merged = merged_sheet_rows(rows, [*MERGE_KEY, "spread", "bucket"]).drop("spread")
    write_buckets(merged, table_dir, version, touched)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table: one row per merge key and year, with the file that its value is from."""
    rows = read_buckets(spark, table_dir, latest_buckets(spark, table_dir))
    if rows is None:
        return spark.createDataFrame([], CURRENT_SCHEMA)
    return current_rows(file_sums(rows))


def upsert_revised_workbooks(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Merge every landed workbook into the current table at ``table_dir`` and return it.

    See :func:`merge_into_current`.  Merging the same files again changes nothing.
    """
    table_dir = table_dir or new_job_dir(spark, "current")
    merge_into_current(trade_sheets(spark, data_dir), table_dir)
    return read_current(spark, table_dir)


def refresh_from_workbook_files(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Merge newly landed workbook files and all landed sheet tables into one current table.

    Product codes get their leading zeros back.  ``table_dir`` gets the table itself as
    ``current``, and a folder ``run=`` with what each run decoded: ``rows``, and as
    ``problems`` the files and cells that couldn't be read.  Running again changes
    nothing in the table.
    """
    table_dir = table_dir or new_job_dir(spark, "refresh")
    run = f"{table_dir}/run={dt.datetime.now(dt.UTC):%Y-%m-%dT%H-%M-%S-%f}"
    landed_workbooks(spark, data_dir).write.parquet(f"{run}/rows")
    decoded = spark.read.parquet(f"{run}/rows")
    decoded.where("error is not null or size(unread) > 0").select(
        "source_file", "flow", "sheet_row", "unread", "error"
    ).write.parquet(f"{run}/problems")

    sheets = trade_sheets(spark, data_dir).unionByName(wide_rows(decoded), allowMissingColumns=True)
    padded = F.when(F.length("product_code") < CODE_DIGITS, F.lpad("product_code", CODE_DIGITS, "0"))
    sheets = sheets.withColumn("product_code", F.coalesce(padded, "product_code"))
    merge_into_current(sheets, f"{table_dir}/current")
    return read_current(spark, f"{table_dir}/current")


def current_total_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly flow totals per reporter after applying late revisions, without World keys."""
    wide = trade_sheets(spark, data_dir).withColumn("partner", strip_space("partner"))
    rows = latest_file_rows(wide).where(
        ~F.coalesce(F.col("partner") == AGGREGATE_LABEL, F.lit(False))
    )
    return yearly_totals(rows, ["flow", "reporter"]).select("flow", "reporter", "year", "total")


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values a later file changed against the previous file holding the same key and year."""
    return changed_values(revised_file_values(trade_sheets(spark, data_dir))).select(
        "flow", "reporter", "partner", "product_code", "year",
        "old_file", "new_file", "old_value", "new_value",
    )
