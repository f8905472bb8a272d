"""The revision merge against a brute-force version on generated files.

File names, labels and values are made up; files share keys, publish at
equal times, repeat rows exactly, leave cells blank and cover different years.
They land in one delivery or in several, in any order.
"""

import datetime as dt
import uuid
from decimal import Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tradeflow.plans import revisions
from tradeflow.sources.buckets import latest_buckets, write_buckets
from tradeflow.sources.sheets import EXPORT, IMPORT, sheet_schema

COLUMNS = 3
cell = st.one_of(st.none(), st.integers(-3, 50))
sheet_row = st.tuples(
    st.sampled_from(["Aland", " Aland", "Bland", None, "World"]),
    st.sampled_from(["0906", "906", None]),
    st.lists(cell, min_size=COLUMNS, max_size=COLUMNS),
    st.booleans(),
)
workbook = st.tuples(st.sampled_from(["a.xlsx", "b.xlsx", "c.xlsx", "d_rev2.xlsx"]), st.integers(0, 3),
                     st.sampled_from([2019, 2020, 2022]), st.lists(sheet_row, min_size=1, max_size=4))
workbooks = st.lists(workbook, min_size=1, max_size=4, unique_by=lambda w: w[0])


def rows_of(name, day, first_year, rows):
    published = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
    out = []
    for i, (partner, code, vals, twice) in enumerate(rows):
        row = (name, i + 2, "Xland", partner, code, "Bark", *[None if v is None else Decimal(v) for v in vals], published)
        out += [row, row] if twice else [row]
    return out


def brute_force(files):
    per_file = {}
    for name, day, first_year, rows in files:
        for partner, code, vals, _ in rows:
            for year, v in enumerate(vals, first_year):
                key = (None if partner is None else partner.strip(), code, year)
                found = per_file.setdefault(key, {})
                known = found.get((day, name))
                found[day, name] = known if v is None else (known or 0) + v
    return {key: (found[max(found)], max(found)[1]) for key, found in per_file.items()}


def land(spark, folder, files):
    """Write each workbook's rows to a file with just its own years."""
    for name, day, first_year, rows in files:
        schema = sheet_schema(EXPORT, range(first_year, first_year + COLUMNS))
        found = spark.createDataFrame(rows_of(name, day, first_year, rows), schema).coalesce(1)
        found.write.mode("append").parquet(f"{folder}/{EXPORT.table}.parquet")
    spark.createDataFrame([], sheet_schema(IMPORT)).write.parquet(f"{folder}/{IMPORT.table}.parquet")
    return folder


def table_of(rows):
    found = [
        ((r["partner"], r["product_code"], r["year"]), (None if r["value"] is None else int(r["value"]), r["source_file"]))
        for r in rows.collect()
    ]
    assert len(found) == len(dict(found))
    return dict(found)


@settings(max_examples=2, deadline=None, phases=[Phase.generate], suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=workbooks)
def test_current_table_matches_brute_force(spark, scratch, files):
    run = f"{scratch}/{uuid.uuid4().hex}"
    want = brute_force(files)
    together = land(spark, f"{run}/all", files)
    assert table_of(revisions.upsert_revised_workbooks(spark, together, f"{run}/once")) == want
    for i, delivery in enumerate([files[1:], files[:1], files[1:]]):
        if delivery:
            got = revisions.upsert_revised_workbooks(spark, land(spark, f"{run}/{i}", delivery), f"{run}/table")
    assert table_of(got) == want
    totals = revisions.current_total_by_year(spark, together).collect()
    wanted = dict.fromkeys((year for partner, _, year in want if partner != "World"), 0)
    for (partner, _, year), (value, _) in want.items():
        if partner != "World":
            wanted[year] += value or 0
    assert {r["year"]: int(r["total"]) for r in totals} == wanted


def test_changes_skip_files_without_the_year(spark, scratch):
    def workbook(name, day, first_year, value):
        return name, day, first_year, [("Aland", "0906", [value] * COLUMNS, False)]

    files = [workbook("a", 0, 2019, 1), workbook("b", 1, 2020, 2), workbook("c", 2, 2019, 2)]
    rows = revisions.revision_changes(spark, land(spark, scratch, files)).collect()
    got = {(r["year"], r["old_file"], r["new_file"], int(r["old_value"]), int(r["new_value"])) for r in rows}
    assert got == {(2020, "a", "b", 1, 2), (2021, "a", "b", 1, 2), (2019, "a", "c", 1, 2)}


def test_a_delivery_rewrites_only_buckets_it_has_rows_for(spark, scratch):
    rows = [(f"Country {i}", "0906", [i, None, 1], False) for i in range(200)]
    table = f"{scratch}/table"
    revisions.upsert_revised_workbooks(spark, land(spark, f"{scratch}/1", [("a", 0, 2019, rows)]), table)
    before = latest_buckets(spark, table)
    assert len(before) == revisions.DEFAULT_BUCKETS and set(before.values()) == {0}
    got = revisions.upsert_revised_workbooks(spark, land(spark, f"{scratch}/2", [("b", 1, 2020, rows[:1])]), table)
    after = latest_buckets(spark, table)
    assert sorted(after.values()) == [0] * 15 + [1]
    values = {(r["partner"], r["year"]): r["value"] for r in got.collect()}
    assert len(values) == 601 and values["Country 0", 2019] == 0 and values["Country 0", 2022] == 1


def test_large_merges_are_shared_out_by_their_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(revisions, "ROWS_A_TASK", 10)
    tasks = []

    def write(rows, *where):
        tasks.append(rows.rdd.getNumPartitions())
        write_buckets(rows, *where)

    monkeypatch.setattr(revisions, "write_buckets", write)
    rows = [(f"Country {i}", "0906", [i, None, 1], False) for i in range(400)]
    for name, day in [("a", 0), ("b", 1)]:
        folder = land(spark, f"{scratch}/{name}", [(name, day, 2019, rows)])
        got = table_of(revisions.upsert_revised_workbooks(spark, folder, f"{scratch}/table"))
        assert len(got) == 1200 and {file for _, file in got.values()} == {name}
    assert tasks == [40, 80]  # the second merge also has the rows of the first
