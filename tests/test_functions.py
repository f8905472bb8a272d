from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradeflow.functions import (
    format_currency,
    growth_pct,
    header_year,
    is_aggregate,
    share_pct,
    strip_space,
    value_class,
    year_of_header,
)

INF = float("inf")


def test_strip_space_removes_unicode_padding(spark):
    labels = [
        "\tWorld ", "　A  B ", "  ", None, "\x1cx\x1f", "Xland  Islands", " y ",
    ]
    df = spark.createDataFrame([(x,) for x in labels], "p string")
    got = [r[0] for r in df.select(strip_space("p")).collect()]
    assert got == [x.strip() if x is not None else None for x in labels]
    twice = [r[0] for r in df.select(strip_space(strip_space("p"))).collect()]
    assert twice == got


def test_is_aggregate_is_case_sensitive_and_never_null(spark):
    df = spark.createDataFrame([(x,) for x in ["World", " World\t", "WORLD", "world", None, "Worlds"]], "p string")
    assert [r[0] for r in df.select(is_aggregate("p")).collect()] == [True, True, False, False, False, False]


@pytest.mark.parametrize(
    "prev, cur, expected",
    [
        (None, 5, 0.0),
        (5, None, 0.0),
        (0, 0, 0.0),
        (0, 3, INF),
        (0, -3, -INF),
        (100, 150, 50.0),
        (150, 75, -50.0),
        (-10, 5, -150.0),
    ],
)
def test_growth_pct_cases(spark, prev, cur, expected):
    dec = [None if v is None else Decimal(v) for v in (prev, cur)]
    df = spark.createDataFrame([tuple(dec)], "prev decimal(20,2), cur decimal(20,2)")
    got = df.select(growth_pct(F.col("prev"), F.col("cur"))).first()[0]
    assert got == pytest.approx(expected) if abs(expected) != INF else got == expected


def test_share_pct_is_null_for_zero_whole(spark):
    df = spark.createDataFrame([(1, 4), (0, 0), (3, None)], "a int, b int")
    assert [r[0] for r in df.select(share_pct(F.col("a"), F.col("b"))).collect()] == [25.0, None, None]


def test_value_class_boundaries_are_exact(spark):
    rows = [(Decimal(t), Decimal("0"), Decimal("6")) for t in ["0", "0.99", "1", "2.99", "3", "5.99", "6"]]
    rows.append((Decimal("7"), Decimal("7"), Decimal("7")))
    rows.append((Decimal("1.00"), Decimal("0.00"), Decimal("3.00")))
    df = spark.createDataFrame(rows, "t decimal(30,2), lo decimal(30,2), hi decimal(30,2)")
    got = [r[0] for r in df.select(value_class(F.col("t"), F.col("lo"), F.col("hi"))).collect()]
    assert got == [1, 1, 2, 3, 4, 6, 6, 1, 3]


def test_format_currency(spark):
    df = spark.createDataFrame(
        [(Decimal("1234.50"),), (Decimal("0"),), (Decimal("-1234567.80"),), (Decimal("12345678901.25"),)],
        "v decimal(30,2)",
    )
    got = [r[0] for r in df.select(format_currency(F.col("v"))).collect()]
    assert got == ["$1,234.50", "$0.00", "$-1,234,567.80", "$12,345,678,901.25"]


def test_header_year(spark):
    assert header_year("exported_value_in_2017") == 2017
    assert header_year("Exported value, total") is None
    assert header_year("v12345") == 1234
    df = spark.createDataFrame([("imported_value_in_2013",), ("importers",)], "h string")
    assert [r[0] for r in df.select(year_of_header("h")).collect()] == [2013, None]
