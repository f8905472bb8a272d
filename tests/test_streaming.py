"""Streaming jobs against the batch reports on the same rows, with files
landing one per micro-batch, a stop and restart, and a replayed batch."""

import datetime as dt
import glob
import os
import shutil
from decimal import Decimal

import pytest

from tests import compare
from tests.sheets import EXPORT_ROWS, IMPORT_ROWS, sheet_tuples
from tradeflow.plans import ingest, overview, revisions
from tradeflow.sources.sheets import EXPORT, IMPORT, sheet_schema
from tradeflow.streaming import jobs

# Four export files: an original, a file repeating some of its rows exactly
# plus another workbook, a late revision, and a file that lands last but was
# published before the original.
ORIGINAL = sheet_tuples(EXPORT_ROWS, source_file="xland/tm_09_0.xlsx")
OTHER = sheet_tuples(EXPORT_ROWS[2:6], source_file="yland/tm_09_1.xlsx", reporter="Yland")
REVISED = sheet_tuples(
    [(p, q, [None if v is None else v + 1 for v in vals]) for p, q, vals in EXPORT_ROWS[:5]],
    source_file="xland/tm_09_0_rev2.xlsx", published=dt.datetime(2025, 2, 1),
)
OLDER = sheet_tuples(EXPORT_ROWS[2:4], source_file="xland/tm_09_old.xlsx", published=dt.datetime(2023, 1, 1))
EXPORT_FILES = [ORIGINAL, ORIGINAL[:3] + OTHER, REVISED, OLDER]
IMPORT_FILES = [sheet_tuples(IMPORT_ROWS, source_file="xland/tm_09_0.xlsx")]


def land(spark, folder, spec, files, scratch):
    os.makedirs(folder, exist_ok=True)
    start = len(os.listdir(folder))
    for i, rows in enumerate(files, start=start):
        tmp = f"{scratch}/tmp_{spec.flow}_{i}"
        spark.createDataFrame(rows, sheet_schema(spec)).coalesce(1).write.parquet(tmp)
        for part in glob.glob(f"{tmp}/part-*.parquet"):
            shutil.copy(part, f"{folder}/{spec.flow}_{i:03d}.parquet")


def batch_dir(spark, scratch, n_export):
    folder = f"{scratch}/batch_{n_export}"
    rows = [r for f in EXPORT_FILES[:n_export] for r in f]
    spark.createDataFrame(rows, sheet_schema(EXPORT)).write.parquet(f"{folder}/{EXPORT.table}.parquet")
    imports = [r for f in IMPORT_FILES for r in f]
    spark.createDataFrame(imports, sheet_schema(IMPORT)).write.parquet(f"{folder}/{IMPORT.table}.parquet")
    return folder


def same(a, b):
    return compare.diff(compare.rows_of_spark(a), compare.rows_of_spark(b))


@pytest.fixture()
def landed(spark, scratch):
    ex, im = f"{scratch}/landing/export", f"{scratch}/landing/import"
    land(spark, im, IMPORT, IMPORT_FILES, scratch)
    return jobs.Landing(ex), jobs.Landing(im), scratch


def forget_last_commit(ckpt):
    """Drop the newest batch commit (and its checksum) so a restart replays that batch."""
    commits = sorted(glob.glob(f"{ckpt}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def run(query):
    query.awaitTermination()
    return query


def test_trade_ingest_matches_batch_and_survives_restart(spark, landed):
    ex, im, scratch = landed
    land(spark, ex.folder, EXPORT, EXPORT_FILES[:2], f"{scratch}/a")
    table, ckpt = f"{scratch}/trade", f"{scratch}/ckpt"
    run(jobs.start_trade_ingest(spark, ex, im, table, ckpt, max_files_per_trigger=1))
    assert same(jobs.read_trade_table(spark, table), ingest.ingest_trade_workbooks(spark, batch_dir(spark, scratch, 2))) is None
    land(spark, ex.folder, EXPORT, EXPORT_FILES[2:], f"{scratch}/b")
    run(jobs.start_trade_ingest(spark, ex, im, table, ckpt, max_files_per_trigger=1))
    assert len(glob.glob(f"{ckpt}/commits/[0-9]*")) >= 3
    full = ingest.ingest_trade_workbooks(spark, batch_dir(spark, scratch, 4))
    assert same(jobs.read_trade_table(spark, table), full) is None
    # Forget the last commit: the batch is replayed on restart and must not double.
    forget_last_commit(ckpt)
    run(jobs.start_trade_ingest(spark, ex, im, table, ckpt, max_files_per_trigger=1))
    assert same(jobs.read_trade_table(spark, table), full) is None


def test_year_totals_match_batch_after_restart(spark, landed):
    ex, im, scratch = landed
    land(spark, ex.folder, EXPORT, EXPORT_FILES[:2], f"{scratch}/a")
    table, ckpt = f"{scratch}/totals", f"{scratch}/ckpt"
    run(jobs.start_year_totals(spark, ex, im, table, ckpt, max_files_per_trigger=1))
    land(spark, ex.folder, EXPORT, EXPORT_FILES[2:], f"{scratch}/b")
    run(jobs.start_year_totals(spark, ex, im, table, ckpt, max_files_per_trigger=1))
    forget_last_commit(ckpt)
    run(jobs.start_year_totals(spark, ex, im, table, ckpt, max_files_per_trigger=1))
    want = overview.total_by_year(spark, batch_dir(spark, scratch, 4))
    assert same(jobs.read_year_totals(spark, table), want) is None


def test_revision_merge_keeps_latest_publication(spark, landed):
    ex, im, scratch = landed
    land(spark, ex.folder, EXPORT, EXPORT_FILES, scratch)
    current, ckpt = f"{scratch}/current", f"{scratch}/ckpt"
    run(jobs.start_revision_merge(spark, ex, im, current, ckpt, max_files_per_trigger=1, buckets=4))
    got = jobs.read_current(spark, current)
    want = revisions.upsert_revised_workbooks(spark, batch_dir(spark, scratch, 4))
    assert same(got, want) is None
    india = got.where("flow = 'export' AND reporter = 'Xland' AND partner = 'India' AND year = 2022").collect()
    assert {r["source_file"] for r in india} == {"xland/tm_09_0_rev2.xlsx"}
    forget_last_commit(ckpt)
    run(jobs.start_revision_merge(spark, ex, im, current, ckpt, max_files_per_trigger=1, buckets=4))
    assert same(jobs.read_current(spark, current), want) is None


JOBS = {
    "trade": (jobs.start_trade_ingest, jobs.read_trade_table, "value"),
    "totals": (jobs.start_year_totals, jobs.read_year_totals, "total"),
    "current": (jobs.start_revision_merge, jobs.read_current, "value"),
}


@pytest.mark.parametrize("job", JOBS)
def test_a_new_year_after_a_restart(spark, landed, job):
    start, read, value = JOBS[job]
    ex, im, scratch = landed
    land(spark, ex.folder, EXPORT, [ORIGINAL], scratch)
    run(start(spark, ex, im, f"{scratch}/table", f"{scratch}/ckpt"))
    years = range(2014, 2024)
    row = ("new.xlsx", 2, "Xland", "India", "090610", "Whole", *[None] * 9, Decimal(7), dt.datetime(2026, 1, 1))
    spark.createDataFrame([row], sheet_schema(EXPORT, years)).coalesce(1).write.mode("append").parquet(ex.folder)
    run(start(spark, ex, im, f"{scratch}/table", f"{scratch}/ckpt"))
    rows = read(spark, f"{scratch}/table").where("flow = 'export'").collect()
    assert [r[value] for r in rows if r["year"] == 2023] == [7]
    assert {r["year"] for r in rows} == set(range(2013, 2024))
    assert not any(r["year"] == 2013 and getattr(r, "source_file", "") == "new.xlsx" for r in rows)


@pytest.mark.parametrize("job", JOBS)
def test_empty_sheets_give_an_empty_table(spark, scratch, job):
    start, read, _ = JOBS[job]
    folders = []
    for spec in (EXPORT, IMPORT):
        folders.append(jobs.Landing(f"{scratch}/{spec.flow}"))
        spark.createDataFrame([], sheet_schema(spec)).write.parquet(folders[-1].folder)
    run(start(spark, *folders, f"{scratch}/table", f"{scratch}/ckpt"))
    rows = read(spark, f"{scratch}/table")
    assert rows.count() == 0 and {"flow", "reporter", "year"} <= set(rows.columns)


def test_only_totals_keep_state(spark, landed):
    ex, im, scratch = landed
    land(spark, ex.folder, EXPORT, EXPORT_FILES[:2], scratch)
    for job, (start, _, _) in JOBS.items():
        query = run(start(spark, ex, im, f"{scratch}/{job}", f"{scratch}/ckpt_{job}"))
        groups = [operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]]
        assert groups == ([30] if job == "totals" else [])
