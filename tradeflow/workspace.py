"""Where jobs write the tables they produce.

Jobs write under the shared folder the session names in
``spark.checkpoint.dir``, which on a cluster is storage every executor and
the driver can reach.  Nothing is written to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster an unset ``spark.checkpoint.dir`` is an error.  A local-mode
    session (one machine, e.g. a test) without one gets a fresh temporary
    folder, recorded in the session so later jobs reuse it.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share"
            )
        path = tempfile.mkdtemp(prefix="tradeflow-")
        spark.conf.set("spark.checkpoint.dir", path)
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tradeflow/{job}/{uuid.uuid4().hex}"


@contextmanager
def open_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Have each task write up to ``most`` partitions of a table side by side.

    By default Spark sorts a task's rows by partition first, which for tables larger
    than memory takes several times their size on disk.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
