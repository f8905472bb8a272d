"""Connected components of a large graph, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every node that ``links`` (columns a, b) names.

    Returns ``node`` and ``component``, the smallest node that can be reached.
    Every round ties each node's larger neighbours to its smallest one, and then
    does the same for its smaller neighbours, until only stars are left.  The
    number of rounds grows with the logarithm of a component's size, and no
    node's neighbours are ever gathered in one place.
    """
    links = stored(_ordered(links.select(F.col("a").alias("high"), F.col("b").alias("low"))), "links")
    before = None
    while True:
        links = stored(_small_star(_large_star(links)), "components")
        state = links.agg(
            F.count("*").alias("rows"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("sum")
        ).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _ordered(links: DataFrame) -> DataFrame:
    return (
        links.where("high != low")
        .select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        links.select(F.col("low"), F.col("high"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    tied = both.where("other > node").join(least, "node")
    return tied.select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    tied = links.join(least, "high").where("low > least")
    return (
        tied.select(F.col("low").alias("high"), F.col("least").alias("low"))
        .union(least.select("high", F.col("least").alias("low")))
        .distinct()
    )
