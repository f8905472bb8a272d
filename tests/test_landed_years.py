"""Years come from each table's headers; selections without rows keep their columns.

Labels and values are made up for the tests.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.sheets import write_sheets
from tradeflow.plans import drilldown, ingest, overview, partners, quality
from tradeflow.sources.boundaries import geometry_type
from tradeflow.sources.sheets import EXPORT, IMPORT
from tradeflow.streaming.jobs import Landing, read_trade_table, start_trade_ingest


@pytest.fixture(scope="module")
def later_exports(spark, tmp_path_factory):
    """Exports of 2014 to 2023 beside imports of 2013 to 2022."""
    source = write_sheets(spark, str(tmp_path_factory.mktemp("usual")))
    folder = write_sheets(spark, str(tmp_path_factory.mktemp("later")))
    table = spark.read.parquet(f"{source}/{EXPORT.table}.parquet")
    shifted = table.toDF(*[
        EXPORT.value_header(int(name[-4:]) + 1) if name.startswith("exported_value") else name for name in table.columns
    ])
    shifted.write.mode("overwrite").parquet(f"{folder}/{EXPORT.table}.parquet")
    return folder


def test_years_follow_the_headers(spark, later_exports):
    years = ingest.distinct_years(spark, later_exports).collect()
    assert [r["year"] for r in years if r["flow"] == "export"] == list(range(2014, 2024))
    assert [r["year"] for r in years if r["flow"] == "import"] == list(range(2013, 2023))
    columns = ingest.select_value_columns(spark, later_exports).columns
    assert columns[-1] == "exported_value_in_2023" and "exported_value_in_2013" not in columns


def test_files_of_one_table_may_cover_different_years(spark, later_exports, tmp_path):
    folder = write_sheets(spark, str(tmp_path), export_rows=[("India", "Whole", [1, 2, 3, 4])])
    table = f"{folder}/{EXPORT.table}.parquet"
    later = spark.read.parquet(f"{later_exports}/{EXPORT.table}.parquet").where("importers = 'Japan'")
    later.withColumn("source_file", F.lit("later.xlsx")).write.mode("append").parquet(table)
    years = ingest.distinct_years(spark, str(tmp_path)).where("flow = 'export'").collect()
    assert [r["year"] for r in years] == list(range(2013, 2024))
    headers = ingest.extract_year(spark, str(tmp_path)).where("flow = 'export'").collect()
    assert {r["year"] for r in headers} == set(range(2013, 2024))

    def values(rows):
        found = rows.where("flow = 'export' and value is not null").groupBy("year").agg(F.sum("value").alias("total"))
        return {r["year"]: r["total"] for r in found.collect()}

    want = {2019: 1, 2020: 2, 2021: 3 + 40, 2022: 4 + 40, 2023: 80}
    assert values(ingest.ingest_trade_workbooks(spark, str(tmp_path))) == want

    landings = [Landing(table), Landing(f"{folder}/{IMPORT.table}.parquet")]
    start_trade_ingest(spark, *landings, f"{tmp_path}/streamed", f"{tmp_path}/checkpoint").awaitTermination()
    assert values(read_trade_table(spark, f"{tmp_path}/streamed")) == want


def test_ingest_adds_no_blank_rows_for_the_other_flow(spark, later_exports):
    rows = ingest.ingest_trade_workbooks(spark, later_exports)
    found = {(r["flow"], r["year"]) for r in rows.select("flow", "year").distinct().collect()}
    assert found == {("export", y) for y in range(2014, 2024)} | {("import", y) for y in range(2013, 2023)}


def test_each_flow_has_its_own_latest_year(spark, later_exports):
    """Exports end in 2023 and imports in 2022."""
    rows = drilldown.latest_year_summary(spark, later_exports).collect()
    got = {(r["flow"], r["partner"], r["product"]): (r["year"], r["total"]) for r in rows}
    assert got["export", "Japan", "Whole"] == (2023, 80) and got["import", "China", "Whole"] == (2022, 50)
    assert got["import", "India", "Whole"] == (2022, 0)
    labels = drilldown.format_currency_labels(spark, later_exports).where("flow = 'import' and partner = 'China'")
    assert {(r["product"], r["year"], r["label"]) for r in labels.collect()} == {
        ("Whole", 2022, "$50.00"), ("Buds", 2022, "$1.00"),
    }


def test_yearly_reports_have_no_years_that_a_flow_lacks(spark, later_exports):
    totals = {(r["flow"], r["year"]): r["total"] for r in overview.total_by_year(spark, later_exports).collect()}
    assert set(totals) == {("export", y) for y in range(2014, 2024)} | {("import", y) for y in range(2013, 2023)}
    sides = {r["year"]: r for r in overview.flows_by_year(spark, later_exports).collect()}
    assert set(sides) == set(range(2013, 2024))
    assert sides[2023]["import_total"] is None and sides[2013]["export_total"] is None
    assert sides[2022]["import_share_pct"] == pytest.approx(51 / 234 * 100)
    growth = overview.growth_of_yearly_totals(spark, later_exports).where("flow = 'export'").collect()
    assert min(r["year"] for r in growth) == 2014


def test_latest_year_of_a_partner_in_older_files(spark, tmp_path):
    folder = write_sheets(spark, str(tmp_path), export_rows=[("India", "Whole", [1, 2, 3, 4]), ("Peru", "Whole", [5, 6, 7, 8])])
    table = f"{folder}/{EXPORT.table}.parquet"
    newer = spark.read.parquet(table).where("importers = 'India'").withColumn("source_file", F.lit("newer.xlsx"))
    newer = newer.withColumn("exported_value_in_2023", F.lit(9).cast("decimal(20,2)")).drop("exported_value_in_2013")
    newer.write.mode("append").parquet(table)
    rows = drilldown.latest_year_summary(spark, folder).where("flow = 'export'").collect()
    assert {(r["partner"], r["year"], r["total"]) for r in rows} == {("India", 2023, 9), ("Peru", 2022, 8)}


def test_empty_tables_give_empty_results(spark, tmp_path):
    folder = write_sheets(spark, str(tmp_path), export_rows=[], import_rows=[])
    assert ingest.ingest_trade_workbooks(spark, folder).count() == 0


def test_clean_rows_leave_nothing_to_set_aside(spark, tmp_path):
    rows = [("India", "Whole", [1, 2, 3, 4])]
    folder = write_sheets(spark, str(tmp_path), export_rows=rows, import_rows=rows)
    assert quality.quarantine_sheet_rows(spark, folder).count() == 0


def test_years_without_columns_give_no_rows(spark, later_exports):
    growth = drilldown.growth_for_year(spark, later_exports, year=2012)
    assert growth.columns[-2:] == ["value", "growth_pct"] and growth.count() == 0
    assert overview.total_by_year(spark, later_exports, years=(1999, 2000)).count() == 0


def test_map_totals_of_selected_products(spark, tmp_path):
    folder = write_sheets(spark, str(tmp_path))

    def totals(products):
        rows = partners.total_by_country(spark, folder, products).where("flow = 'export'").collect()
        return {r["country"]: r["total"] for r in rows}

    assert totals(None)["India"] == Decimal(100 + 150 + 75 + 20 + 40)
    assert totals(["Ground"])["India"] == Decimal(20)
    assert "Japan" not in totals(["Ground"])


def test_text_after_a_geometry_does_not_parse(spark):
    texts = [('{"type": "Polygon"}', "Polygon"), ('{"type": "Polygon"} junk', None), ("junk", None), (None, None)]
    rows = spark.createDataFrame(texts, "geometry string, want string").select(geometry_type("geometry").alias("got"), "want")
    assert all(r["got"] == r["want"] for r in rows.collect())
