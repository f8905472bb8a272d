"""Streaming ingest, yearly totals and revision merge.

Sheet files land in folders (one for export sheets, one for import sheets)
and are read as file streams, oldest first.  Every job keeps a checkpoint, and
every write a micro-batch makes is idempotent for its batch id, so a job stopped
at any point and restarted from its checkpoint neither loses nor repeats rows: a
batch that is replayed after a failure rewrites exactly what it wrote before.

Copies of sheet rows are found by looking into the tables that the jobs write, so
no job keeps state that grows with the rows landed so far.  The years are read from
the files' headers whenever a job starts; a file with a year that is new since then
is loaded without it, so restart the jobs when a year is added.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.operators.aggregates import TOTAL, zero
from tradeflow.operators.filters import exclude_aggregate
from tradeflow.operators.reshape import long_rows
from tradeflow.plans.ingest import LONG_KEYS, LONG_TABLE_COLUMNS, LONG_TABLE_SCHEMA
from tradeflow.plans.revisions import DEFAULT_BUCKETS, merge_into_current, read_current
from tradeflow.sources.sheets import (
    EXPORT,
    FLOWS,
    IMPORT,
    SheetSpec,
    landed_schema,
    normalize_sheet,
    sheet_schema,
    with_absent_marked,
    year_columns,
)
from tradeflow.workspace import open_partitions

TOTALS_SCHEMA = "flow string, reporter string, year int, total decimal(30,2)"


@dataclass(frozen=True)
class Landing:
    """Where one sheet layout lands: a folder and an optional file-name glob."""

    folder: str
    glob: str | None = None


def _sheet_stream(spark: SparkSession, landing: Landing, spec: SheetSpec,
                  max_files_per_trigger: int | None) -> DataFrame:
    try:
        schema = landed_schema(spark, landing.folder, spec, landing.glob or "*")
    except AnalysisException:  # nothing has landed yet
        schema = sheet_schema(spec)
    reader = spark.readStream.schema(with_absent_marked(schema, spec))
    if landing.glob:
        reader = reader.option("pathGlobFilter", landing.glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return normalize_sheet(reader.parquet(landing.folder), spec)


def sheet_streams(spark: SparkSession, exports: Landing, imports: Landing,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Both sheet streams as wide trade rows, files taken in landing order."""
    ex = _sheet_stream(spark, exports, EXPORT, max_files_per_trigger)
    im = _sheet_stream(spark, imports, IMPORT, max_files_per_trigger)
    return ex.unionByName(im, allowMissingColumns=True)


def _overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None,
           output_mode: str = "append") -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _read_written(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """A table that a job writes, empty as long as it has written nothing."""
    try:
        return spark.read.schema(schema).parquet(table_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# --- long trade table -------------------------------------------------------


def start_trade_ingest(spark: SparkSession, exports: Landing, imports: Landing, table_dir: str,
                       checkpoint: str, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append newly landed sheet rows to the long trade table.

    Each batch writes its rows under its own ``batch_id`` partition, so a replayed
    batch replaces its own output.  Rows that earlier batches wrote are left out.  A
    row's copies share its time of publication, so only the part of the table from
    the same time is read for that.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            first, last = batch.agg(F.min("published_at"), F.max("published_at")).first()
            if first is None:
                return
            row = ["flow", "source_file", "sheet_row"]
            written = _read_written(spark, table_dir, f"{LONG_TABLE_SCHEMA}, batch_id long")
            written = written.where((F.col("batch_id") < batch_id) & F.col("published_at").between(first, last))
            new = batch.dropDuplicates(row).join(written.select(*row).distinct(), row, "left_anti")
            out = long_rows(new, LONG_KEYS).select(*LONG_TABLE_COLUMNS, F.lit(batch_id).alias("batch_id"))
            with open_partitions(batch.sparkSession, len(FLOWS) * len(year_columns(batch))):
                _overwrite_partitions(out, table_dir, "flow", "year", "batch_id")
        finally:
            batch.unpersist()

    return _start(sheet_streams(spark, exports, imports, max_files_per_trigger), write_batch, checkpoint, trigger)


def read_trade_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The long trade table written by :func:`start_trade_ingest`."""
    return _read_written(spark, table_dir, LONG_TABLE_SCHEMA).select(*LONG_TABLE_COLUMNS)


# --- yearly totals ----------------------------------------------------------


def _latest_version(spark: SparkSession, table_dir: str, below: int | None = None) -> int | None:
    versions = _read_written(spark, table_dir, "version int")
    if below is not None:
        versions = versions.where(F.col("version") < below)
    return versions.agg(F.max("version")).first()[0]


def start_year_totals(spark: SparkSession, exports: Landing, imports: Landing, table_dir: str,
                      checkpoint: str, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep yearly totals per flow and reporter up to date as rows arrive.

    Every arriving row counts except World lines.  The running sums are Spark's
    streaming aggregation state, one entry per flow, reporter and year; each
    micro-batch emits the groups it changed and writes the merged table as version
    ``batch_id``.
    """
    keys = ["flow", "reporter", "year"]
    rows = exclude_aggregate(sheet_streams(spark, exports, imports, max_files_per_trigger))
    sums = long_rows(rows, keys[:2]).groupBy(*keys).agg(F.coalesce(F.sum("value").cast(TOTAL), zero()).alias("total"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        previous = _latest_version(spark, table_dir, below=batch_id)
        updated = batch.withColumn("new", F.lit(True))
        if previous is not None:
            table = spark.read.schema(TOTALS_SCHEMA).parquet(f"{table_dir}/version={previous}")
            updated = updated.unionByName(table.withColumn("new", F.lit(False)))
        updated = updated.groupBy(*keys).agg(F.max_by("total", "new").alias("total"))
        updated.write.mode("overwrite").parquet(f"{table_dir}/version={batch_id}")

    return _start(sums, merge, checkpoint, trigger, output_mode="update")


def read_year_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest version of the yearly totals table."""
    version = _latest_version(spark, table_dir)
    return _read_written(spark, f"{table_dir}/version={version}", TOTALS_SCHEMA)


# --- current table with late revisions --------------------------------------


def start_revision_merge(spark: SparkSession, exports: Landing, imports: Landing, table_dir: str,
                         checkpoint: str, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None,
                         buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Merge newly landed sheet rows into the current table, latest publication first.

    Each micro-batch is an update of the table by
    :func:`~tradeflow.plans.revisions.merge_into_current`, numbered by its batch id.
    A file that lands late but was published earlier never wins.  Read the table
    with :func:`~tradeflow.plans.revisions.read_current`.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            merge_into_current(batch, table_dir, batch_id, buckets)
        finally:
            batch.unpersist()

    return _start(sheet_streams(spark, exports, imports, max_files_per_trigger), merge, checkpoint, trigger)


__all__ = [
    "Landing",
    "read_current",
    "read_trade_table",
    "read_year_totals",
    "sheet_streams",
    "start_revision_merge",
    "start_trade_ingest",
    "start_year_totals",
]
