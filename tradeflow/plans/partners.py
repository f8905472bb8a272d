"""Countries panel: who the partners are and how much each one traded.

Partners are raw labels (``'Xland '`` and ``'Xland'`` are two partners);
countries are labels with surrounding white space removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.numbers import share_pct, value_class
from tradeflow.functions.text import AGGREGATE_LABEL, is_aggregate, strip_space
from tradeflow.operators.aggregates import period_totals, yearly_totals
from tradeflow.operators.filters import exclude_aggregate, filter_products
from tradeflow.operators.ranking import top_k
from tradeflow.sources.sheets import sheet_spec, trade_sheets

TOP_K = 10


def named_partner_rows(spark: SparkSession, data_dir: str, years=None) -> DataFrame:
    """Wide rows with a partner label that is not the sheet's World line."""
    wide = trade_sheets(spark, data_dir, years=years)
    return exclude_aggregate(wide.where(F.col("partner").isNotNull()))


def total_by_partner(spark: SparkSession, data_dir: str, years=None) -> DataFrame:
    """Whole-period total per flow, reporter and raw partner label.

    ``years=(lo, hi)`` limits the period (all years found by default).
    """
    rows = named_partner_rows(spark, data_dir, years)
    return period_totals(rows, ["flow", "reporter", "partner"]).select(
        "flow", "reporter", "partner", "total"
    )


def top_partners(spark: SparkSession, data_dir: str, k: int = TOP_K, years=None) -> DataFrame:
    """Each reporter's ``k`` largest export and import partners over the whole period.

    Ranked by total descending, ties broken by partner label in code-point
    order; a group with fewer partners returns all of them.  ``years=(lo, hi)``
    limits the period.
    """
    totals = total_by_partner(spark, data_dir, years)
    ranked = top_k(
        totals, ["flow", "reporter"], [F.col("total").desc(), F.col("partner").asc()], k
    )
    return ranked.select("flow", "reporter", F.col("rank").cast("int"), "partner", "total")


def top_partners_by_year(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Each reporter's ``k`` largest partners in every year, per flow."""
    rows = named_partner_rows(spark, data_dir)
    totals = yearly_totals(rows, ["flow", "reporter", "partner"])
    ranked = top_k(
        totals,
        ["flow", "reporter", "year"],
        [F.col("total").desc(), F.col("partner").asc()],
        k,
    )
    return ranked.select(
        "flow", "reporter", "year", F.col("rank").cast("int"), "partner", "total"
    )


def partner_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partner's percentage of its reporter's flow total over the whole period.

    The share window runs over one aggregated row per partner.
    """
    totals = total_by_partner(spark, data_dir)
    whole = F.sum("total").over(Window.partitionBy("flow", "reporter"))
    return totals.select(
        "flow", "reporter", "partner", "total", share_pct(F.col("total"), whole).alias("share_pct")
    )


def country_sheet_rows(spark: SparkSession, data_dir: str, products=None) -> DataFrame:
    """Wide rows keyed by cleaned country, without NULL countries or World lines."""
    wide = filter_products(trade_sheets(spark, data_dir), products).withColumn("country", strip_space("partner"))
    return wide.where(F.col("country").isNotNull() & (F.col("country") != AGGREGATE_LABEL))


def total_by_country(spark: SparkSession, data_dir: str, products=None) -> DataFrame:
    """Whole-period total per flow, reporter and cleaned country name, for the map.

    Padded variants of a label fall together; case variants stay apart.
    ``products`` limits the totals (``None``: all).
    """
    rows = country_sheet_rows(spark, data_dir, products)
    return period_totals(rows, ["flow", "reporter", "country"]).select(
        "flow", "reporter", "country", "total"
    )


def with_value_classes(country_totals: DataFrame, groups=("flow", "reporter")) -> DataFrame:
    """Add the map's colour class (1..6) within each of ``groups``.

    The min/max window runs over one row per country.
    """
    w = Window.partitionBy(*groups)
    lo = F.min("total").over(w)
    hi = F.max("total").over(w)
    return country_totals.withColumn("value_class", value_class(F.col("total"), lo, hi))


def value_classes(spark: SparkSession, data_dir: str, products=None) -> DataFrame:
    """Each country's period total with its equal-width colour class of six."""
    return with_value_classes(total_by_country(spark, data_dir, products)).select(
        "flow", "reporter", "country", "total", "value_class"
    )


def map_totals_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's period total and colour class for every single product.

    This feeds the map when one product is selected; for several, add up their totals.
    """
    groups = ["flow", "reporter", "product"]
    rows = country_sheet_rows(spark, data_dir).where(F.col("product").isNotNull())
    totals = period_totals(rows, [*groups, "country"])
    return with_value_classes(totals, groups).select(*groups, "country", "total", "value_class")


def _flows(flow: str | None) -> tuple[str, ...]:
    return ("export", "import") if flow is None else (sheet_spec(flow).flow,)


def distinct_partners(spark: SparkSession, data_dir: str, flow: str | None = None) -> DataFrame:
    """Sorted partner labels per flow and reporter, for the partner selector.

    Raw labels; World lines are left out and a NULL label is one entry.
    ``flow`` limits the list (and the scan) to one sheet.
    """
    wide = trade_sheets(spark, data_dir, flows=_flows(flow))
    return (
        wide.where(~is_aggregate("partner"))
        .select("flow", "reporter", "partner")
        .distinct()
        .orderBy(
            F.col("flow").asc_nulls_first(),
            F.col("reporter").asc_nulls_first(),
            F.col("partner").asc_nulls_first(),
        )
    )


def distinct_products(spark: SparkSession, data_dir: str, flow: str | None = None) -> DataFrame:
    """Sorted raw product labels per flow, for the product selector; NULL is one entry.

    ``flow`` limits the list (and the scan) to one sheet.
    """
    wide = trade_sheets(spark, data_dir, flows=_flows(flow))
    return (
        wide.select("flow", "product")
        .distinct()
        .orderBy(F.col("flow").asc_nulls_first(), F.col("product").asc_nulls_first())
    )


def clean_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw partner label per flow with its cleaned country name."""
    wide = trade_sheets(spark, data_dir)
    return (
        wide.select("flow", "partner")
        .distinct()
        .withColumn("country", strip_space("partner"))
    )


def partner_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries written under several raw labels that differ only by padding.

    Counts sheet rows per (flow, label) first, so the variant check runs over
    one row per label.
    """
    wide = trade_sheets(spark, data_dir).where(F.col("partner").isNotNull())
    per_label = (
        wide.groupBy("flow", "partner")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("country", strip_space("partner"))
    )
    labels = F.count(F.lit(1)).over(Window.partitionBy("flow", "country"))
    return (
        per_label.withColumn("labels", labels)
        .where(F.col("labels") >= 2)
        .select("flow", "country", "partner", "row_count")
    )


def top_products(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Each reporter's ``k`` largest products per flow over the whole period.

    World lines and rows without a product are left out; ties go to the
    product label in code-point order.
    """
    rows = exclude_aggregate(trade_sheets(spark, data_dir)).where(F.col("product").isNotNull())
    totals = period_totals(rows, ["flow", "reporter", "product"])
    ranked = top_k(
        totals, ["flow", "reporter"], [F.col("total").desc(), F.col("product").asc()], k
    )
    return ranked.select("flow", "reporter", F.col("rank").cast("int"), "product", "total")


def partner_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How concentrated each reporter's trade is on few partners, per flow and year.

    ``hhi`` is the Herfindahl-Hirschman index: the sum of squared partner
    shares in percent (10,000 when one partner takes everything), over raw
    partner labels without World lines.  Years whose partner totals do not
    add up to a positive value get a NULL index.  The shares' common divisor is
    taken out of the sum, so each year's partners are read once.
    """
    per_partner = yearly_totals(
        named_partner_rows(spark, data_dir), ["flow", "reporter", "partner"]
    )
    total = F.col("total").cast("double")
    return per_partner.groupBy("flow", "reporter", "year").agg(
        F.count(F.when(F.col("total") != 0, 1)).alias("trading_partners"),
        F.sum("total").cast("decimal(30,2)").alias("total"),
        F.when(F.sum("total") > 0, 10000 * F.sum(total * total) / F.pow(F.sum(total), F.lit(2))).alias("hhi"),
    )


def mirror_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country pair's trade as both sides report it, per year.

    ``export_reported`` is what ``exporter`` reports exporting to ``importer``
    (its export sheet, partner stripped); ``import_reported`` is what
    ``importer`` reports importing from ``exporter``.  Pairs reported by only
    one side keep NULL for the other.  ``gap`` is export minus import where
    both exist.  Both sides are aggregated to one row per pair and year
    before the join, so the join never sees raw sheet rows.
    """
    rows = country_sheet_rows(spark, data_dir).where(F.col("reporter").isNotNull())
    totals = yearly_totals(rows, ["flow", "reporter", "country"])
    exports = totals.where(F.col("flow") == "export").select(
        F.col("reporter").alias("exporter"), F.col("country").alias("importer"), "year",
        F.col("total").alias("export_reported"),
    )
    imports = totals.where(F.col("flow") == "import").select(
        F.col("country").alias("exporter"), F.col("reporter").alias("importer"), "year",
        F.col("total").alias("import_reported"),
    )
    pairs = exports.join(imports, ["exporter", "importer", "year"], "full_outer")
    return pairs.select(
        "exporter", "importer", "year", "export_reported", "import_reported",
        (F.col("export_reported") - F.col("import_reported")).alias("gap"),
    )
