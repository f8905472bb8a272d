"""tradeflow: trade-statistics analytics on Spark.

Workbook sheets of import and export values (one column per year) are read as
Spark DataFrames, normalised into one wide row per sheet row, and turned into
yearly totals, shares, product breakdowns, partner rankings, growth series,
map-ready country totals, revision merges and data-quality reports.

Every operator is a lazy DataFrame -> DataFrame function built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the Parquet
scan and plans partial aggregation before each shuffle.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
