"""Top-k within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int = 10) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, with a ``rank`` column.

    ``order`` must break every tie so ranks are unique.  Spark applies the
    limit per partition before the window's shuffle (a group limit), so only
    ``k`` rows per group and map task travel.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return (
        df.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
    )
