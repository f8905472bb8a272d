"""Map data: country totals matched to boundary features by exact name.

Boundary documents hold a fixed, small number of features (a few hundred),
independent of the trade volume.  The per-group feature grid therefore
broadcasts the features after checking their count, and the trade side is
only ever shuffled in aggregated form (one row per flow, reporter, country).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.text import WHITE_SPACE, strip_space
from tradeflow.operators.aggregates import period_totals
from tradeflow.plans.partners import country_sheet_rows, total_by_country, with_value_classes
from tradeflow.sources.boundaries import boundary_features, read_boundary_table
from tradeflow.workspace import new_job_dir


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature of the landed boundary documents."""
    return boundary_features(read_boundary_table(spark, f"{data_dir}/boundary_files.parquet"))


def ingest_boundaries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load boundary documents into a table of one row per feature and write it.

    Features whose geometry text does not parse keep a NULL ``geometry_type``
    and are flagged in ``geometry_parses``.  Returns the written table.
    """
    out_dir = out_dir or new_job_dir(spark, "boundaries")
    feats = features(spark, data_dir).withColumn(
        "geometry_parses", F.col("geometry").isNull() | F.col("geometry_type").isNotNull()
    )
    feats.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).select(
        "file_path", "feature_index", "name", "iso_code", "geometry_type", "geometry"
    )


def _feature_grid(spark: SparkSession, data_dir: str, totals: DataFrame, extra) -> DataFrame:
    """Every (flow, reporter) with totals, times every feature, with the matching total."""
    feats = features(spark, data_dir).select("file_path", "feature_index", "name", *extra)
    groups = totals.select("flow", "reporter").distinct()
    grid = groups.crossJoin(feats)
    t = totals.select(
        F.col("flow").alias("t_flow"),
        F.col("reporter").alias("t_reporter"),
        F.col("country").alias("t_country"),
        *[c for c in totals.columns if c not in ("flow", "reporter", "country")],
    )
    cond = (
        (grid["flow"] == t["t_flow"])
        & grid["reporter"].eqNullSafe(t["t_reporter"])
        & (grid["name"] == t["t_country"])
    )
    return grid.join(t, cond, "left")


def boundary_join(spark: SparkSession, data_dir: str, products=None) -> DataFrame:
    """Each boundary feature with its country's period total, per flow and reporter.

    Names match exactly; unmatched features get a NULL value and countries
    without a feature do not appear.  ``products`` limits the totals (``None``: all).
    """
    totals = total_by_country(spark, data_dir, products)
    grid = _feature_grid(spark, data_dir, totals, [])
    return grid.select(
        "flow", "reporter", "file_path", "feature_index", "name", F.col("total").alias("value")
    )


def country_map_data(spark: SparkSession, data_dir: str, products=None) -> DataFrame:
    """Map-ready rows: every feature's geometry, country total and colour class.

    ``products`` limits the totals (``None``: all).
    """
    totals = with_value_classes(total_by_country(spark, data_dir, products))
    grid = _feature_grid(spark, data_dir, totals, ["geometry"])
    return grid.select(
        "flow",
        "reporter",
        "file_path",
        "feature_index",
        "name",
        "geometry",
        F.col("total").alias("value"),
        "value_class",
    )


def unmatched_map_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading countries with no boundary feature, and feature names with no trade, per flow."""
    countries = period_totals(country_sheet_rows(spark, data_dir), ["flow", "country"])
    names = (
        features(spark, data_dir)
        .where(F.col("name").isNotNull())
        .select("name")
        .distinct()
        .select(F.explode(F.array(F.lit("export"), F.lit("import"))).alias("n_flow"), "name")
    )
    joined = countries.join(
        names,
        (countries["flow"] == names["n_flow"]) & (countries["country"] == names["name"]),
        "full_outer",
    )
    has_trade = F.col("country").isNotNull()
    return joined.where(F.col("name").isNull() | ~has_trade).select(
        F.coalesce("flow", "n_flow").alias("flow"),
        F.when(has_trade, "no_feature").otherwise("no_trade").alias("side"),
        F.coalesce("country", "name").alias("name"),
        "total",
    )


def _spelling(name: str) -> F.Column:
    """A country name as it is compared loosely: case, inner spaces and a final "Rep." don't matter."""
    spaced = F.regexp_replace(strip_space(name), f"[{WHITE_SPACE}]+", " ")
    return F.regexp_replace(F.lower(spaced), r" rep\.$", ", republic of")


def map_name_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boundary names of each trading country, spelled the same or nearly so.

    ``match`` is ``exact``, ``loose`` for each name that only differs in case,
    spaces or the short form of "Republic of", or ``none`` with a NULL name.
    """
    countries = country_sheet_rows(spark, data_dir).where("country != ''").select("country").distinct()
    names = features(spark, data_dir).select(F.col("name").alias("boundary_name")).distinct()
    exact = F.coalesce(F.col("country") == F.col("boundary_name"), F.lit(False))
    found = (
        countries.withColumn("spelling", _spelling("country"))
        .join(names.withColumn("spelling", _spelling("boundary_name")), "spelling", "left")
        .withColumn("exact", exact)
        .withColumn("has_exact", F.max("exact").over(Window.partitionBy("country")))
    )
    match = F.when(F.col("exact"), "exact").when(F.col("boundary_name").isNotNull(), "loose").otherwise("none")
    return found.where("exact or not has_exact").select("country", "boundary_name", match.alias("match"))
