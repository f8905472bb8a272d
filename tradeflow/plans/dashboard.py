"""Figures that count every trade once, as its latest published file gives it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.text import AGGREGATE_LABEL, strip_space
from tradeflow.operators.aggregates import TOTAL, dedupe_copies, yearly_totals
from tradeflow.operators.revisions import latest_file_rows
from tradeflow.plans.quality import faults
from tradeflow.sources.sheets import trade_sheets, year_columns
from tradeflow.workspace import new_job_dir


def _by_country(wide: DataFrame) -> DataFrame:
    """Wide rows with cleaned partner names, without missing ones and World lines."""
    return wide.withColumn("partner", strip_space("partner")).where(F.col("partner") != AGGREGATE_LABEL)


def publish_dashboard_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the one table that feeds the dashboard's year, product and country panels.

    Rows with a negative value or a blank partner, product code or product are
    written to ``set_aside`` with their reasons.  Of the others, the latest file
    counts for each partner and product code.  Their yearly totals are written to
    ``totals``: ``panel`` is ``year``, ``product`` or ``country``, and ``item`` is
    the product or country.  Each run adds a folder of its own to both tables, named
    ``run=`` and its time, and returns what it wrote.
    """
    out_dir = out_dir or new_job_dir(spark, "dashboard")
    run = f"run={dt.datetime.now(dt.UTC):%Y-%m-%dT%H-%M-%S-%f}"
    wide = trade_sheets(spark, data_dir)
    checked = wide.withColumn("reasons", faults(wide, ["partner", "product_code", "product"]))
    dedupe_copies(checked.where("size(reasons) > 0")).write.parquet(f"{out_dir}/set_aside/{run}")

    sound = _by_country(checked.where("size(reasons) = 0")).withColumn("product", strip_space("product"))
    counting = latest_file_rows(sound)
    panels = [("year", F.lit("")), ("product", F.col("product")), ("country", F.col("partner"))]
    items = F.inline(F.array(*[F.struct(F.lit(panel).alias("panel"), item.alias("item")) for panel, item in panels]))
    rows = counting.select("flow", "reporter", items, "held", *[c for _, c in year_columns(counting)])
    yearly_totals(rows, ["flow", "reporter", "panel", "item"]).write.parquet(f"{out_dir}/totals/{run}")
    schema = "flow string, reporter string, panel string, item string, year int, total decimal(30,2)"
    return spark.read.schema(schema).parquet(f"{out_dir}/totals/{run}").select(
        "flow", "reporter", "year", "panel", "item", "total"
    )


def fill_blanks_from_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reporter's trade per country and product code, blanks filled from the other side.

    What X exports to Y is also what Y imports from X.  Where a reporter's latest
    file leaves a year blank, the partner's value is taken.  ``origin`` says whose
    it is: ``reported``, ``partner``, or ``none`` where both are blank.
    """
    wide = trade_sheets(spark, data_dir).where("reporter is not null and product_code is not null")
    years = year_columns(wide)
    exports = F.col("flow") == "export"
    sides = {"export": exports, "import": ~exports}
    trade = ["exporter", "importer", "product_code"]
    rows = _by_country(wide).select(
        F.when(exports, F.col("reporter")).otherwise(F.col("partner")).alias("exporter"),
        F.when(exports, F.col("partner")).otherwise(F.col("reporter")).alias("importer"),
        "product_code", "flow", "source_file", "sheet_row", "published_at", "held", *[c for _, c in years],
    )
    # The rows of both sides come together once and are sorted once.  They are added up in that
    # order, since a hash table of nearly as many trades as rows wouldn't fit in memory.
    counting = latest_file_rows(rows.repartition(*trade), ["flow", *trade])
    both = Window.partitionBy(*reversed(trade))
    sums = {f"{flow}_held": F.bit_or(F.when(side, F.col("held"))).over(both) for flow, side in sides.items()} | {
        f"{flow}_{y}": F.sum(F.when(side, F.col(c))).over(both).cast(TOTAL) for flow, side in sides.items() for y, c in years
    }
    numbered = counting.withColumns(sums | {"number": F.row_number().over(both.orderBy("flow"))})
    trades = numbered.where("number = 1").select(*trade, *sums)
    cells = [
        F.struct(
            F.lit(flow).alias("flow"),
            F.col(reporter).alias("reporter"),
            F.col(country).alias("country"),
            F.lit(y).alias("year"),
            (F.getbit(f"{flow}_held", F.lit(y % 64)) == 1).alias("reports"),
            F.col(f"{flow}_{y}").alias("reported"),
            F.col(f"{other}_{y}").alias("mirrored"),
        )
        for flow, other, reporter, country in (
            ("export", "import", "exporter", "importer"), ("import", "export", "importer", "exporter"),
        )
        for y, _ in years
    ]
    origin = F.when(F.col("reported").isNotNull(), "reported").when(F.col("mirrored").isNotNull(), "partner")
    return trades.select("product_code", F.inline(F.array(*cells))).where("reports").select(
        "flow", "reporter", "country", "product_code", "year",
        F.coalesce("reported", "mirrored").alias("value"), origin.otherwise("none").alias("origin"),
    )


def export_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each country specialises in: its revealed comparative advantage per product and year.

    ``advantage`` is the product's share of the reporter's exports divided by its
    share of all reporters' exports; above 1 means specialised.  It is NULL where
    a divisor is 0.
    """
    wide = trade_sheets(spark, data_dir, flows=("export",)).where(
        "reporter is not null and product_code is not null and product is not null"
    )
    rows = latest_file_rows(_by_country(wide).withColumn("product", strip_space("product")))
    exports = yearly_totals(rows, ["reporter", "product"], "exports")
    # One row per year.
    world = F.broadcast(exports.groupBy("year").agg(F.sum("exports").alias("world")))
    rows = exports.join(world, "year").select(
        "reporter", "product", "year", "exports",
        F.sum("exports").over(Window.partitionBy("reporter", "year")).cast("double").alias("own"),
        F.sum("exports").over(Window.partitionBy("product", "year")).cast("double").alias("everyone"),
        F.col("world").cast("double").alias("world"),
    )
    advantage = (F.col("exports").cast("double") / F.col("own")) / (F.col("everyone") / F.col("world"))
    return rows.select(
        "reporter", "product", "year", "exports",
        F.when((F.col("own") != 0) & (F.col("everyone") != 0) & (F.col("world") != 0), advantage).alias("advantage"),
    )
