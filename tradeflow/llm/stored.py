"""Written copies of intermediate tables, which cut a plan's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.workspace import new_job_dir

BROADCAST_ROWS = 1_000_000


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` under the session's shared folder and read it back.

    The copy outlives a lost executor, and later steps don't compute it again.
    """
    spark = table.sparkSession
    path = new_job_dir(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def few(table: DataFrame) -> DataFrame:
    """Have ``table``, which holds a few numbers per row, sent to every executor for a join.

    This spares the other side, often whole texts, a shuffle.  A table of more than
    a million rows is left to Spark, which then shuffles both sides.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
