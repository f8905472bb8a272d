"""Tables that are brought up to date bucket by bucket.

Rows are dealt to a fixed number of buckets.  An update writes the buckets that it
changes to a folder of their own, named by its version, and then lists them.  Readers
take each bucket from the latest update that lists it, so files never change, buckets
that an update doesn't touch keep theirs, and an update that dies half-way leaves
nothing visible::

    rows/version=7/bucket=3/...     the rows of bucket 3 since update 7
    updates/version=7/...           the buckets that update 7 wrote

One job updates a table at a time.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_buckets(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[int, int]:
    """Each bucket with the latest version that wrote it, optionally of those below ``before``."""
    try:
        updates = spark.read.schema("bucket int, version int").parquet(f"{table_dir}/updates")
    except AnalysisException:  # no update so far
        return {}
    if before is not None:
        updates = updates.where(F.col("version") < before)
    return {row["bucket"]: row["version"] for row in updates.groupBy("bucket").agg(F.max("version").alias("version")).collect()}


def read_buckets(spark: SparkSession, table_dir: str, buckets: dict[int, int]) -> DataFrame | None:
    """The rows of ``buckets``, as :func:`latest_buckets` gives them; columns that some lack are NULL there."""
    if not buckets:
        return None
    folders = [f"{table_dir}/rows/version={version}/bucket={bucket}" for bucket, version in sorted(buckets.items())]
    reader = spark.read.option("mergeSchema", "true").option("basePath", f"{table_dir}/rows")
    return reader.parquet(*folders).drop("version")


def write_buckets(rows: DataFrame, table_dir: str, version: int, buckets: Collection[int]) -> None:
    """Write ``rows``, which hold all that ``buckets`` have from now on, as update ``version``.

    The column ``bucket`` says where a row belongs.  Each task writes a file for every
    bucket that it has rows of, so ``rows`` should be partitioned by ranges of it.
    Writing the same version again replaces what an earlier attempt left.
    """
    spark = rows.sparkSession
    rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{table_dir}/rows/version={version}")
    written = spark.range(max(buckets) + 1).select(F.col("id").cast("int").alias("bucket")).where(F.col("bucket").isin(*buckets))
    written.coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/updates/version={version}")
