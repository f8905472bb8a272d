"""Data-quality reports on the landed sheets.

Each report names the rows or groups that would distort the dashboard's
figures: rows that cannot be attributed, pairs listed twice, aggregate lines
that disagree with their partners, and workbooks missing a trade sheet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.text import is_aggregate, strip_space
from tradeflow.operators.aggregates import TOTAL, dedupe_copies, explode_years, zero
from tradeflow.sources.sheets import trade_sheets, year_columns
from tradeflow.workspace import new_job_dir

EXPORT_SHEET = "importing_markets"
IMPORT_SHEET = "supplying_markets"

WORKBOOK_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("reporter", T.StringType()),
        T.StructField("product_group", T.StringType()),
        T.StructField("sheet_names", T.ArrayType(T.StringType())),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("byte_size", T.LongType()),
    ]
)


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing of landed workbook files, with its declared schema."""
    return spark.read.schema(WORKBOOK_FILES_SCHEMA).parquet(f"{data_dir}/workbook_files.parquet")


def faults(wide: DataFrame, labels: Sequence[str]) -> F.Column:
    """Why a row must be set aside: ``missing_<label>`` for each blank label, ``negative_value``."""
    missing = [
        F.when(F.coalesce(strip_space(label) == "", F.lit(True)), f"missing_{label}") for label in labels
    ]
    negative = F.lit(False)
    for _, c in year_columns(wide):
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    return F.array_compact(F.array(*missing, F.when(negative, "negative_value")))


def quarantine_reasons(wide: DataFrame) -> DataFrame:
    """One row per failing sheet row and reason; copies of a row are judged once.

    Reasons: ``missing_partner`` (NULL or blank label), ``missing_product``
    (NULL or blank description) and ``negative_value`` (any cell below 0).
    """
    rows = dedupe_copies(wide)
    reasons = faults(rows, ["partner", "product"])
    return rows.select("flow", "source_file", "sheet_row", F.explode(reasons).alias("reason"))


def quarantine_sheet_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sheet rows that ingest must set aside, with their reasons."""
    out_dir = out_dir or new_job_dir(spark, "quarantine")
    quarantine_reasons(trade_sheets(spark, data_dir)).write.mode("overwrite").partitionBy(
        "flow"
    ).parquet(out_dir)
    schema = "flow string, source_file string, sheet_row int, reason string"
    return spark.read.schema(schema).parquet(out_dir).select("flow", "source_file", "sheet_row", "reason")


def validate_workbook_sheets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per landed workbook: which trade sheets it has and how many rows each delivered.

    Status is ``ok`` with both sheets, ``partial`` with one and
    ``no_trade_sheet`` with neither.  The report is written and returned.
    """
    out_dir = out_dir or new_job_dir(spark, "workbook_report")
    files = read_workbook_files(spark, data_dir)
    rows = (
        trade_sheets(spark, data_dir)
        .select("flow", "source_file", "sheet_row")
        .distinct()
        .groupBy("source_file")
        .agg(
            F.count(F.when(F.col("flow") == "export", 1)).alias("export_rows"),
            F.count(F.when(F.col("flow") == "import", 1)).alias("import_rows"),
        )
    )
    has_export = F.array_contains("sheet_names", EXPORT_SHEET)
    has_import = F.array_contains("sheet_names", IMPORT_SHEET)
    report = files.join(rows, files["file_path"] == rows["source_file"], "left").select(
        "file_path",
        files["reporter"],
        files["published_at"],
        F.coalesce(has_export, F.lit(False)).alias("has_export_sheet"),
        F.coalesce(has_import, F.lit(False)).alias("has_import_sheet"),
        F.coalesce(F.col("export_rows"), F.lit(0)).cast("bigint").alias("export_rows"),
        F.coalesce(F.col("import_rows"), F.lit(0)).cast("bigint").alias("import_rows"),
    )
    both = F.col("has_export_sheet") & F.col("has_import_sheet")
    one = F.col("has_export_sheet") | F.col("has_import_sheet")
    report = report.withColumn(
        "status",
        F.when(both, "ok").when(one, "partial").otherwise("no_trade_sheet"),
    )
    report.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def duplicate_partner_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner and product pairs listed on more than one row of the same sheet.

    Copies of a row share its ``sheet_row``, so counting distinct row numbers
    counts them once.  Pairs with a single row number are left out before
    anything is counted, since there are nearly as many of them as rows.
    """
    pair = ["flow", "source_file", "partner", "product_code"]
    rows = Window.partitionBy(*reversed(pair))
    listed = trade_sheets(spark, data_dir).select(
        *pair, "sheet_row", F.min("sheet_row").over(rows).alias("first_row"), F.max("sheet_row").over(rows).alias("last_row")
    )
    return listed.where("first_row < last_row").groupBy(*pair).agg(
        F.countDistinct("sheet_row").alias("row_count"),
        F.min("first_row").alias("first_row"),
        F.max("last_row").alias("last_row"),
    )


def world_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sheet's World line against the sum of its listed partners, per product and year."""
    rows = dedupe_copies(trade_sheets(spark, data_dir)).where(F.col("product").isNotNull())
    agg_row = is_aggregate("partner")
    cols = year_columns(rows)
    aggs = [F.count(F.when(agg_row, 1)).alias("world_rows"), F.bit_or("held").alias("held")]
    for y, c in cols:
        aggs.append(F.sum(F.when(agg_row, F.col(c))).cast(TOTAL).alias(f"w_{y}"))
        aggs.append(F.sum(F.when(~agg_row, F.col(c))).cast(TOTAL).alias(f"p_{y}"))
    keys = ["flow", "source_file", "product"]
    summed = rows.groupBy(*keys).agg(*aggs).where(F.col("world_rows") > 0)

    def cells(y, _):
        world = F.col(f"w_{y}")
        partners = F.coalesce(F.col(f"p_{y}"), zero())
        return {"world_value": world, "partner_sum": partners, "gap": world - partners}

    return explode_years(summed, keys, cells, years=[y for y, _ in cols])
