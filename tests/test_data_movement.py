"""How often the jobs shuffle and sort sheet rows, which decides the disk space that large tables take."""

import re

import pytest

from tests.sheets import write_sheets
from tradeflow.plans.catalog import REPORTS


def plans_of(spark, job, folder):
    """The plans of all that ``job`` runs, as first planned, without their details."""
    store = spark._jsparkSession.sharedState().statusStore()
    bus = spark.sparkContext._jsc.sc().listenerBus()
    bus.waitUntilEmpty()
    before = store.executionsCount()
    REPORTS[job](spark, folder).write.format("noop").mode("overwrite").save()
    bus.waitUntilEmpty()
    found = store.executionsList()
    texts = [found.apply(i).physicalPlanDescription() for i in range(before, found.size())]
    return [re.split(r"\n\n\n", text.split("== Initial Plan ==")[-1])[0] for text in texts]


@pytest.mark.parametrize("job, shuffles", [
    ("stream_upsert_revisions", 1),
    ("refresh_from_workbook_files", 1),
    ("upsert_revised_workbooks", 1),
    ("publish_dashboard_table", 2),
    ("export_specialisation", 7),
    ("revision_changes", 1),
    ("fill_blanks_from_partners", 1),
    ("duplicate_partner_product_rows", 1),
])
def test_no_step_shuffles_more_than_needed(spark, scratch, job, shuffles):
    files = spark.createDataFrame([], "file_path string, reporter string, content binary, published_at timestamp")
    files.write.parquet(f"{scratch}/raw_workbooks.parquet")
    plans = plans_of(spark, job, write_sheets(spark, scratch))
    # Reports are planned with their reading steps; a job's largest step is its write.
    steps = [plan for plan in plans if "WriteFiles" in plan] or plans
    assert max(len(re.findall(r"[-+:] Exchange \(", plan)) for plan in steps) == shuffles


@pytest.mark.parametrize("job", ["ingest_trade_workbooks", "stream_trade_workbooks"])
def test_long_rows_are_written_unsorted(spark, scratch, job):
    plans = plans_of(spark, job, write_sheets(spark, scratch))
    writes = [plan for plan in plans if "WriteFiles" in plan and "Generate" in plan]
    assert writes
    for plan in writes:
        assert "Sort (" not in plan.split("Generate")[0]
