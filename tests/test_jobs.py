"""Jobs that write tables: reruns, idempotence and load order."""

import datetime as dt
from decimal import Decimal

from tests.sheets import sheet_tuples, write_sheets
from tradeflow.plans import ingest, revisions
from tradeflow.sources.sheets import EXPORT, IMPORT, sheet_schema


def test_ingest_rerun_adds_no_duplicates(spark, small_dir, scratch):
    table = f"{scratch}/trade"
    first = ingest.ingest_trade_workbooks(spark, small_dir, table_dir=table).count()
    again = ingest.ingest_trade_workbooks(spark, small_dir, table_dir=table).count()
    assert first == again
    keys = ingest.read_long_table(spark, table).groupBy("flow", "source_file", "sheet_row", "year").count()
    assert keys.where("count > 1").count() == 0


def test_ingest_rejects_value_columns_without_year(spark, scratch):
    folder = write_sheets(spark, scratch)
    df = spark.read.parquet(f"{folder}/{EXPORT.table}.parquet").withColumnRenamed(
        "exported_value_in_2013", "exported_value_total"
    )
    df.write.parquet(f"{scratch}/bad/{EXPORT.table}.parquet")
    spark.read.parquet(f"{folder}/{IMPORT.table}.parquet").write.parquet(f"{scratch}/bad/{IMPORT.table}.parquet")
    try:
        ingest.ingest_trade_workbooks(spark, f"{scratch}/bad")
    except ValueError as err:
        assert "names no year" in str(err)
    else:
        raise AssertionError("a value column without a year must be rejected")


def _write(spark, folder, rows):
    spark.createDataFrame(rows, sheet_schema(EXPORT)).write.mode("overwrite").parquet(f"{folder}/{EXPORT.table}.parquet")
    spark.createDataFrame([], sheet_schema(IMPORT)).write.mode("overwrite").parquet(f"{folder}/{IMPORT.table}.parquet")


def test_upsert_is_idempotent_and_order_free(spark, scratch):
    old = sheet_tuples([("India", "Whole", [1, 2, 3, 4]), ("Japan", "Whole", [5, 5, 5, 5])], source_file="a.xlsx")
    new = sheet_tuples([("India", "Whole", [9, 9, None, 9])], source_file="b.xlsx", published=dt.datetime(2025, 1, 1))
    late_old = sheet_tuples([("India", "Whole", [7, 7, 7, 7])], source_file="c.xlsx", published=dt.datetime(2023, 1, 1))

    def table(batches, name):
        for i, rows in enumerate(batches):
            _write(spark, f"{scratch}/{name}{i}", rows)
            out = revisions.upsert_revised_workbooks(spark, f"{scratch}/{name}{i}", table_dir=f"{scratch}/{name}")
        return sorted(tuple(r) for r in out.collect())

    forward = table([old, new, late_old], "f")
    backward = table([late_old, new, old], "b")
    rerun = table([old + new + late_old, old + new + late_old], "r")
    assert forward == backward == rerun
    india = [r for r in forward if r[2] == "India" and r[4] >= 2019]
    assert [(r[5], r[6]) for r in india] == [
        (Decimal("9.00"), "b.xlsx"), (Decimal("9.00"), "b.xlsx"), (None, "b.xlsx"), (Decimal("9.00"), "b.xlsx")
    ]
    assert {r[6] for r in forward if r[2] == "Japan"} == {"a.xlsx"}
