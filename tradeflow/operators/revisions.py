"""Late revisions: a later-published workbook replaces an earlier one's values.

The merge key is (flow, reporter, stripped partner, product_code) and the year; NULLs
are valid key values and match each other.  Of the files that hold a key and have a
column for the year, the one with the greatest ``(published_at, source_file)`` counts.
That is a maximum, so files can be merged in any order and more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradeflow.functions.text import strip_space
from tradeflow.operators.aggregates import explode_years, sum_years
from tradeflow.sources.sheets import holds, year_columns

MERGE_KEY = ["flow", "reporter", "partner", "product_code"]


def _newest_first(key: Sequence[str], *then: str) -> WindowSpec:
    """The rows of each ``key`` by file, newest first.

    The key's last column differs most, so comparing it first makes sorting faster.
    """
    return Window.partitionBy(*reversed(key)).orderBy(F.desc("published_at"), F.desc("source_file"), *then)


def without_copies(rows: DataFrame, key: Sequence[str] = MERGE_KEY) -> DataFrame:
    """Keep one of each set of copies of a sheet row, and leave the rows sorted by ``key`` and file.

    Copies share their key, so they are found next to each other.  What follows by
    ``key`` needs no shuffle of its own.
    """
    row = F.struct("source_file", "sheet_row")
    before = F.lag(row).over(_newest_first(key, "sheet_row"))
    return rows.withColumn("copy", before.eqNullSafe(row)).where("not copy").drop("copy")


def counting_years(rows: DataFrame, key: Sequence[str] = MERGE_KEY) -> DataFrame:
    """Keep of each row the years for which its file is the newest one that holds the ``key``.

    ``rows`` are wide.  Rows left without a year are dropped.
    """
    files = _newest_first(key)
    same_file = files.rangeBetween(Window.currentRow, Window.currentRow)
    # What newer files hold is what all rows up to the one before a file's first hold.
    rows = rows.withColumn("up_to_here", F.bit_or("held").over(files))
    rows = rows.withColumn("before", F.coalesce(F.lag("up_to_here").over(files), F.lit(0).cast("long")))
    taken = F.bit_and("before").over(same_file)
    left = rows.withColumn("held", F.col("held").bitwiseAND(F.bitwise_not(taken))).where("held != 0")
    return left.drop("up_to_here", "before").withColumns({c: F.when(holds(y), F.col(c)) for y, c in year_columns(rows)})


def latest_file_rows(wide: DataFrame, key: Sequence[str] = MERGE_KEY) -> DataFrame:
    """The sheet rows of the latest file that holds the key and year; other years of a row are blank.

    Labels are taken as they stand.  The rows are shuffled once, by ``key``.
    """
    return counting_years(without_copies(wide, key), key)


def merged_sheet_rows(rows: DataFrame, key: Sequence[str] = MERGE_KEY) -> DataFrame:
    """The sheet rows that still count, of old and new ones together; copies are dropped.

    What an earlier merge dropped can't count again, since the file that replaced it stays.
    ``alone`` says that a row is the only one that its file has for the key.
    """
    rows = without_copies(rows.withColumn("partner", strip_space("partner")), key)
    same_file = _newest_first(key).rangeBetween(Window.currentRow, Window.currentRow)
    return counting_years(rows.withColumn("alone", F.count(F.lit(1)).over(same_file) == 1), key)


def file_sums(merged: DataFrame) -> DataFrame:
    """Per merge key and file, the yearly sums of rows from :func:`merged_sheet_rows`.

    Only rows that aren't alone are shuffled to be added up.
    """
    keys = [*MERGE_KEY, "source_file", "published_at"]
    if "alone" not in merged.columns:  # tables written before rows were marked
        return sum_years(merged, keys)
    alone = F.coalesce("alone", F.lit(False))
    single = merged.where(alone).select(*keys, "held", *[c for _, c in year_columns(merged)])
    return sum_years(merged.where(~alone), keys).unionByName(single, allowMissingColumns=True)


def revised_file_values(wide: DataFrame) -> DataFrame:
    """Per merge key that several files hold, and file: the file's yearly sums (NULL when all blank)."""
    rows = without_copies(wide.withColumn("partner", strip_space("partner")))
    file, holders = F.struct("published_at", "source_file"), Window.partitionBy(*reversed(MERGE_KEY))
    rows = rows.withColumn("revised", F.min(file).over(holders) != F.max(file).over(holders)).where("revised")
    return sum_years(rows, [*MERGE_KEY, "source_file", "published_at"])


def current_rows(per_file: DataFrame) -> DataFrame:
    """One row per merge key and year with the value of the file that counts."""
    return explode_years(
        per_file, [*MERGE_KEY, "source_file", "published_at"], lambda y, c: {"value": F.col(c)}
    ).select(*MERGE_KEY, "year", "value", "source_file", "published_at")


def changed_values(per_file: DataFrame) -> DataFrame:
    """Values a file changed compared with the previous file holding the same key and year.

    Files of one key are ordered by ``(published_at, source_file)``; the
    window spans the few files that share a key, never a whole table.
    """
    years = year_columns(per_file)
    before = (
        Window.partitionBy(*MERGE_KEY).orderBy("published_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prev = per_file.select(
        *MERGE_KEY,
        "held",
        F.col("source_file").alias("new_file"),
        *[F.col(c).alias(f"new_{y}") for y, c in years],
        *[
            F.last(F.when(holds(y), F.struct("source_file", F.col(c).alias("value"))), ignorenulls=True).over(before).alias(f"old_{y}")
            for y, c in years
        ],
    )
    pairs = explode_years(
        with_prev,
        [*MERGE_KEY, "new_file"],
        lambda y, _: {
            "old_file": F.col(f"old_{y}.source_file"), "old_value": F.col(f"old_{y}.value"), "new_value": F.col(f"new_{y}")
        },
        years=[y for y, _ in years],
    )
    return pairs.where(F.col("old_file").isNotNull() & ~F.col("old_value").eqNullSafe(F.col("new_value")))
