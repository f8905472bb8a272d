"""Hand-worked results on a small sheet pair with padded labels, blanks,
zeros, ties, World lines, a missing partner and a missing product."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.sheets import write_sheets
from tradeflow.operators.reshape import pivot_products, unpivot_products
from tradeflow.plans import drilldown, geo, overview, partners, quality, revisions, selections

INF = float("inf")


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_sheets(spark, str(tmp_path_factory.mktemp("golden")))


def late(rows, key="total"):
    return [float(r[key]) for r in sorted(rows, key=lambda r: r["year"]) if r["year"] >= 2019]


def test_total_by_year(spark, golden):
    rows = overview.total_by_year(spark, golden).where("flow = 'export'").collect()
    assert late(rows) == [156, 247, 118, 214]
    assert len(rows) == 10
    imports = overview.total_by_year(spark, golden).where("flow = 'import'").collect()
    assert late(imports) == [31, 61, 91, 51]


def test_overview_counts_world_lines(spark, golden):
    rows = overview.overview_by_year(spark, golden).where("flow = 'export'").collect()
    assert late(rows) == [311, 492, 233, 424]
    assert sum(r["share_pct"] for r in rows) == pytest.approx(100.0)


def test_share_by_year(spark, golden):
    rows = overview.share_by_year(spark, golden).where("flow = 'export'").collect()
    shares = [round(r["share_pct"], 4) for r in sorted(rows, key=lambda r: r["year"]) if r["year"] >= 2019]
    assert shares == [21.2245, 33.6054, 16.0544, 29.1156]


def test_top_partners_ranks_raw_labels_and_breaks_ties(spark, golden):
    rows = partners.top_partners(spark, golden).where("flow = 'export'").orderBy("rank").collect()
    assert [(r["partner"], float(r["total"])) for r in rows] == [
        ("India", 345), ("Japan", 160), ("Korea, Republic of", 160), ("India ", 40), ("Peru", 10), ("Chile", 0),
    ]
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5, 6]


def test_top_partners_keeps_k(spark, golden):
    rows = partners.top_partners(spark, golden, k=2).where("flow = 'export'").collect()
    assert len(rows) == 2


def test_total_by_country_merges_padded_labels(spark, golden):
    rows = partners.value_classes(spark, golden).where("flow = 'export'").collect()
    got = {r["country"]: (float(r["total"]), r["value_class"]) for r in rows}
    assert got == {"India": (385, 6), "Japan": (160, 3), "Korea, Republic of": (160, 3), "Chile": (0, 1), "Peru": (10, 1)}


def _series(df, partner, product, col="growth_pct"):
    rows = df.where((F.col("partner") == partner) & (F.col("product") == product)).collect()
    return [r[col] for r in sorted(rows, key=lambda r: r["year"]) if r["year"] >= 2019]


def test_growth_with_and_without_carry(spark, golden):
    carry = drilldown.growth_rates(spark, golden).where("flow = 'export'")
    plain = drilldown.growth_rates_no_carry(spark, golden).where("flow = 'export'")
    assert _series(carry, "India", "Whole") == [0, 50, 0, -50]
    assert _series(plain, "India", "Whole") == [0, 50, 0, 0]
    assert _series(carry, "India", "Ground") == [0, 0, INF, -100]
    assert _series(carry, "Japan", "Whole") == [0, 0, 0, 100]
    assert _series(carry, "Chile", "Ground") == [0, 0, 0, 0]


def test_growth_for_year_uses_earlier_years(spark, golden):
    rows = drilldown.growth_for_year(spark, golden, year=2022).where("flow = 'export' AND partner = 'India'").collect()
    assert {r["product"]: r["growth_pct"] for r in rows} == {"Ground": -100.0, "Whole": -50.0}


def test_latest_year_keeps_blank_latest_year(spark, golden):
    rows = drilldown.latest_year_summary(spark, golden).where("flow = 'import' AND partner = 'India'").collect()
    assert [(r["year"], r["total"]) for r in rows] == [(2022, Decimal("0.00"))]
    none = drilldown.latest_year_summary(spark, golden).where("flow = 'import' AND partner = 'Japan'").collect()
    assert none == []


def test_drilldown_labels(spark, golden):
    rows = drilldown.partner_drilldown(spark, golden).where(
        "flow = 'export' AND partner = 'India' AND product = 'Whole' AND year = 2020"
    ).collect()
    assert rows[0]["label"] == "$150.00"


def test_partner_matrix_over_one_partner(spark, golden):
    m = drilldown.partner_matrix(spark, golden, partners=["Chile"], products=["Ground", "Whole"])
    rows = m.where("flow = 'export' AND year >= 2019").orderBy("year").collect()
    assert [r["Ground"] for r in rows] == [Decimal("0.00")] * 4
    assert [r["Whole"] for r in rows] == [None] * 4


def test_product_matrix_with_and_without_world(spark, golden):
    m = drilldown.product_matrix(spark, golden, products=["Whole", "Ground"], include_aggregate=True)
    rows = m.where("flow = 'export' AND year >= 2019").orderBy("year").collect()
    assert [int(r["Whole"]) for r in rows] == [230, 410, 110, 340]
    m = drilldown.product_matrix(spark, golden, products=["Whole"], include_aggregate=False)
    rows = m.where("flow = 'export' AND year >= 2019").orderBy("year").collect()
    assert [int(r["Whole"]) for r in rows] == [115, 205, 55, 170]


def test_selections_handle_none_lists_and_empty_lists(spark, golden):
    none_partner = selections.filter_partners(spark, golden, partners=[None]).collect()
    assert {r["partner"] for r in none_partner} == {None}
    assert selections.filter_products(spark, golden, products=[]).count() == 0
    assert selections.filter_products(spark, golden, products="Whole").where("product <> 'Whole'").count() == 0
    with pytest.raises(ValueError):
        selections.filter_flow(spark, golden, flow="Export")


def test_exclude_aggregate_keeps_missing_partners(spark, golden):
    rows = selections.exclude_aggregate(spark, golden).where("flow = 'export'")
    assert rows.where("partner IS NULL").count() == 10
    assert rows.where("trim(partner) = 'World'").count() == 0


def test_boundary_join_by_exact_name(spark, golden, tiny_dir, tmp_path):
    # Boundary features made up for the test: three of them match countries.
    import shutil
    from tradeflow.sources.boundaries import BOUNDARY_TABLE_SCHEMA

    folder = str(tmp_path)
    for t in ("export_sheet_rows", "import_sheet_rows"):
        shutil.copytree(f"{golden}/{t}.parquet", f"{folder}/{t}.parquet")
    square = '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}'
    feats = [
        ("Feature", (name, None), square) for name in ["India", "Japan", "Korea", "Brazil"]
    ] + [("Feature", (None, None), square), ("Feature", ("Chile", None), None)]
    spark.createDataFrame([("b.geojson", "FeatureCollection", feats)], BOUNDARY_TABLE_SCHEMA).write.parquet(
        f"{folder}/boundary_files.parquet"
    )
    rows = geo.boundary_join(spark, folder).where("flow = 'export'").orderBy("feature_index").collect()
    assert [(r["name"], r["value"]) for r in rows] == [
        ("India", Decimal("385.00")), ("Japan", Decimal("160.00")), ("Korea", None), ("Brazil", None),
        (None, None), ("Chile", Decimal("0.00")),
    ]
    unmatched = geo.unmatched_map_names(spark, folder).where("flow = 'export'").collect()
    assert {(r["side"], r["name"]) for r in unmatched} == {
        ("no_feature", "Korea, Republic of"), ("no_feature", "Peru"), ("no_trade", "Korea"), ("no_trade", "Brazil"),
    }
    feats_out = geo.ingest_boundaries(spark, folder).orderBy("feature_index").collect()
    assert [r["geometry_type"] for r in feats_out] == ["Polygon"] * 5 + [None]


def test_quarantine_reasons(spark, golden):
    rows = quality.quarantine_sheet_rows(spark, golden).collect()
    reasons = {(r["flow"], r["sheet_row"], r["reason"]) for r in rows}
    assert reasons == {("export", 10, "missing_partner"), ("export", 11, "missing_product")}


def test_world_reconciliation(spark, golden):
    rows = quality.world_row_reconciliation(spark, golden).where(
        "flow = 'export' AND product = 'Whole' AND year = 2019"
    ).collect()
    assert [(r["world_value"], r["partner_sum"], r["gap"]) for r in rows] == [
        (Decimal("115.00"), Decimal("115.00"), Decimal("0.00"))
    ]


def test_current_table_prefers_later_publication(spark, tmp_path):
    import datetime as dt

    from tests.sheets import sheet_tuples
    from tradeflow.sources.sheets import EXPORT, IMPORT, sheet_schema

    first = sheet_tuples([("India", "Whole", [1, 2, 3, None])], source_file="a.xlsx")
    revised = sheet_tuples(
        [("India ", "Whole", [1, 5, 3, 4])], source_file="a_rev2.xlsx", published=dt.datetime(2025, 3, 1)
    )
    folder = str(tmp_path)
    spark.createDataFrame(first + revised + revised, sheet_schema(EXPORT)).write.parquet(f"{folder}/{EXPORT.table}.parquet")
    spark.createDataFrame([], sheet_schema(IMPORT)).write.parquet(f"{folder}/{IMPORT.table}.parquet")
    current = revisions.upsert_revised_workbooks(spark, folder).where("year >= 2019").orderBy("year").collect()
    assert [(r["partner"], r["value"], r["source_file"]) for r in current] == [
        ("India", Decimal(v), "a_rev2.xlsx") for v in ["1.00", "5.00", "3.00", "4.00"]
    ]
    changes = revisions.revision_changes(spark, folder).orderBy("year").collect()
    assert [(r["year"], r["old_value"], r["new_value"]) for r in changes] == [
        (2020, Decimal("2.00"), Decimal("5.00")), (2022, None, Decimal("4.00")),
    ]
    totals = revisions.current_total_by_year(spark, folder).where("year = 2020").collect()
    assert [r["total"] for r in totals] == [Decimal("5.00")]


def test_pivot_then_unpivot_gives_back_the_totals(spark, golden):
    totals = overview.total_by_year_product(spark, golden)
    matrix = pivot_products(totals, ["Buds", "Ground", "Whole"])
    assert matrix.columns == ["flow", "reporter", "year", "Buds", "Ground", "Whole"]
    back = unpivot_products(matrix, value="total").where("total IS NOT NULL")
    assert sorted(tuple(r) for r in back.select("flow", "reporter", "year", "product", "total").collect()) == sorted(
        tuple(r) for r in totals.select("flow", "reporter", "year", "product", "total").collect()
    )
    holes = unpivot_products(matrix, value="total").where("flow = 'export' AND product = 'Buds'")
    assert {r["total"] for r in holes.collect()} == {None}


def test_all_products_come_as_a_map(spark, golden):
    for matrix in (drilldown.product_matrix, drilldown.partner_matrix, drilldown.pivot_product_totals):
        row = matrix(spark, golden).where("flow = 'import' and year = 2020").first()
        assert row["totals"] == {"Whole": 120 if matrix is drilldown.product_matrix else 60, "Buds": 1}


def test_products_that_differ_only_in_case_can_be_written(spark, scratch):
    totals = spark.createDataFrame(
        [("export", "X", 2020, "Bark", 1), ("export", "X", 2020, "BARK", 2), ("export", "X", 2020, "Year", 3)],
        "flow string, reporter string, year int, product string, total int",
    )
    pivot_products(totals, ["Bark", "BARK", "Year"]).write.parquet(f"{scratch}/matrix")
    row = spark.read.parquet(f"{scratch}/matrix").first().asDict()
    assert row == {"flow": "export", "reporter": "X", "year": 2020, "Bark": 1, "BARK (2)": 2, "Year (2)": 3}


def test_year_range_limits_the_period(spark, golden):
    rows = overview.share_by_year(spark, golden, years=(2021, 2022)).where("flow = 'export'").collect()
    assert sorted((r["year"], float(r["total"])) for r in rows) == [(2021, 118.0), (2022, 214.0)]
    assert sum(r["share_pct"] for r in rows) == pytest.approx(100.0)
    top = partners.top_partners(spark, golden, years=(2022, 2022)).where("flow = 'export'").orderBy("rank").collect()
    assert [(r["partner"], float(r["total"])) for r in top][:2] == [("Japan", 80.0), ("India", 75.0)]
    growth = drilldown.growth_rates(spark, golden, years=(2021, 2022)).where(
        "flow = 'export' AND partner = 'India' AND product = 'Whole'"
    ).orderBy("year").collect()
    assert [r["growth_pct"] for r in growth] == [0.0, 0.0]


def test_unpivot_handles_awkward_column_names(spark):
    # Made-up product names with a dot, a backtick and spaces.
    matrix = spark.createDataFrame([("export", "X", 2020, 1, 2, 3)], ["flow", "reporter", "year", "a.b", "c`d", " e "])
    got = sorted((r["product"], r["value"]) for r in unpivot_products(matrix).collect())
    assert got == [(" e ", 3), ("a.b", 1), ("c`d", 2)]


def test_selector_lists_for_one_flow(spark, golden):
    rows = partners.distinct_partners(spark, golden, flow="import").collect()
    assert [r["partner"] for r in rows] == ["China", "India"]
    products = [r["product"] for r in partners.distinct_products(spark, golden, flow="export").collect()]
    assert products == [None, "Ground", "Whole"]
    with pytest.raises(ValueError):
        partners.distinct_products(spark, golden, flow="both")
