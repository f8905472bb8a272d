"""Hand-worked results of the reports that count each trade by its latest file.

All countries, products and values here are made up for the tests.
"""

import datetime as dt

import pytest

from tests.sheets import sheet_tuples
from tradeflow.plans import dashboard
from tradeflow.sources.sheets import EXPORT, IMPORT, sheet_schema

REVISED = dt.datetime(2025, 3, 1)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("latest"))
    exports = sheet_tuples([("Yland ", "Whole", [10, 20, None, None]), ("Yland", "Ground", [30, 20, 5, 0]), ("World", "Whole", [99] * 4)], "a")
    exports += sheet_tuples([("Yland", "Whole", [10, 60, None, None])], "a2", published=REVISED)
    exports += sheet_tuples([("Xland", "Whole", [40, 20, 5, 0]), ("Xland", "Buds", [-1, 1, 1, 1])], "b", "Yland")
    imports = sheet_tuples([("Xland", "Whole", [1, 2, 3, None])], "c", "Yland")
    spark.createDataFrame(exports, sheet_schema(EXPORT)).write.parquet(f"{folder}/{EXPORT.table}.parquet")
    spark.createDataFrame(imports, sheet_schema(IMPORT)).write.parquet(f"{folder}/{IMPORT.table}.parquet")
    return folder


def test_blanks_are_filled_from_the_other_side(spark, landed):
    rows = dashboard.fill_blanks_from_partners(spark, landed).where("product_code = '090610' and year >= 2019")
    got = {(r["flow"], r["reporter"], r["year"]): (r["value"], r["origin"]) for r in rows.collect()}
    assert [got["export", "Xland", year] for year in range(2019, 2023)] == [
        (10, "reported"), (60, "reported"), (3, "partner"), (None, "none"),
    ]
    assert got["import", "Yland", 2021] == (3, "reported")


def test_specialisation_by_hand(spark, landed):
    rows = dashboard.export_specialisation(spark, landed).where("year = 2020 and reporter = 'Xland'").collect()
    got = {r["product"]: (r["exports"], r["advantage"]) for r in rows}
    # Xland exports 80, everyone 101: 80 of it Whole, 20 Ground.
    assert got["Whole"] == (60, pytest.approx((60 / 80) / (80 / 101)))
    assert got["Ground"] == (20, pytest.approx((20 / 80) / (20 / 101)))


def test_dashboard_panels_add_up_and_bad_rows_are_set_aside(spark, landed, scratch):
    rows = dashboard.publish_dashboard_table(spark, landed, f"{scratch}/out").where("year = 2020 and flow = 'export'")
    got = {(r["reporter"], r["panel"], r["item"]): r["total"] for r in rows.collect()}
    assert got == {
        ("Xland", "year", ""): 80, ("Xland", "country", "Yland"): 80, ("Xland", "product", "Whole"): 60,
        ("Xland", "product", "Ground"): 20, ("Yland", "year", ""): 20, ("Yland", "country", "Xland"): 20,
        ("Yland", "product", "Whole"): 20,
    }
    aside = spark.read.parquet(f"{scratch}/out/set_aside").collect()
    assert [(r["product"], r["reasons"]) for r in aside] == [("Buds", ["negative_value"])]
