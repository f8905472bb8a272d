"""The streaming jobs run over landed sheet tables until drained.

Each function starts its job with an available-now trigger over the sheet
tables in ``data_dir``, waits until every landed file is processed and
returns the table the job maintains.  ``files_per_batch`` limits the files that a
micro-batch takes from each table, oldest first.  Checkpoints and tables go to a
fresh folder under the session's shared checkpoint folder unless ``work_dir`` is
given; rerunning with the same ``work_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.sources.sheets import EXPORT, IMPORT
from tradeflow.streaming.jobs import (
    Landing,
    read_current,
    read_trade_table,
    read_year_totals,
    start_revision_merge,
    start_trade_ingest,
    start_year_totals,
)
from tradeflow.workspace import new_job_dir


def _landings(data_dir: str) -> tuple[Landing, Landing]:
    """Each table may be a single file or a folder of files."""
    return tuple(Landing(f"{data_dir}/{spec.table}.parquet*") for spec in (EXPORT, IMPORT))


def _drained(start, read, spark: SparkSession, data_dir: str, work_dir: str, files_per_batch: int | None) -> DataFrame:
    exports, imports = _landings(data_dir)
    start(
        spark, exports, imports, f"{work_dir}/table", f"{work_dir}/checkpoint", max_files_per_trigger=files_per_batch
    ).awaitTermination()
    return read(spark, f"{work_dir}/table")


def stream_trade_workbooks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the landed sheets into the long trade table and return it once drained."""
    work_dir = work_dir or new_job_dir(spark, "trade_stream")
    return _drained(start_trade_ingest, read_trade_table, spark, data_dir, work_dir, files_per_batch)


def stream_year_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the landed sheets into the yearly totals table and return it once drained."""
    work_dir = work_dir or new_job_dir(spark, "totals_stream")
    return _drained(start_year_totals, read_year_totals, spark, data_dir, work_dir, files_per_batch)


def stream_upsert_revisions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the landed sheets into the current table and return it once drained."""
    work_dir = work_dir or new_job_dir(spark, "current_stream")
    return _drained(start_revision_merge, read_current, spark, data_dir, work_dir, files_per_batch)
