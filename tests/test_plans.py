"""Physical plan checks: pushed filters, partial aggregation, no Python in
the batch reports, and no window over a whole flow."""

import pytest

from tradeflow.plans import drilldown, overview, partners, selections


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report",
    [
        overview.total_by_year,
        overview.share_by_year,
        overview.flows_by_year,
        partners.top_partners,
        partners.value_classes,
        drilldown.growth_rates,
        drilldown.partner_drilldown,
    ],
)
def test_batch_reports_stay_in_the_jvm(spark, small_dir, report):
    text = plan_text(report(spark, small_dir))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_aggregation_is_partial_before_the_shuffle(spark, small_dir):
    text = plan_text(overview.total_by_year(spark, small_dir))
    assert "partial_sum" in text
    exchange = text.index("Exchange")
    assert text.index("partial_sum") > exchange  # the partial step sits below the exchange


def test_flow_filter_prunes_the_other_table(spark, small_dir):
    text = plan_text(selections.filter_flow(spark, small_dir, flow="import"))
    assert "import_sheet_rows" in text and "export_sheet_rows" not in text


def test_product_filter_reaches_the_scan(spark, small_dir):
    df = selections.filter_products(spark, small_dir, products=["x"])
    assert "PushedFilters: [In(product_description" in plan_text(df) or "PushedFilters: [IsNotNull(product_description), EqualTo(product_description" in plan_text(df)


def test_only_needed_columns_are_read(spark, small_dir):
    text = plan_text(partners.total_by_partner(spark, small_dir))
    assert "source_file" not in text.split("ReadSchema")[1].split("\n")[0]


def test_growth_needs_no_window(spark, small_dir):
    text = plan_text(drilldown.growth_rates(spark, small_dir))
    assert "Window" not in text and "Sort " not in text


def test_top_partners_limits_before_the_window_shuffle(spark, small_dir):
    text = plan_text(partners.top_partners(spark, small_dir))
    assert "WindowGroupLimit" in text


def test_one_year_selection_reads_one_value_column(spark, small_dir):
    text = plan_text(selections.filter_year(spark, small_dir, year=2020))
    read = [line for line in text.split("\n") if "ReadSchema" in line or "FileScan" in line]
    assert read and all("2020" in line and "2019" not in line and "2021" not in line for line in read)


def test_year_outside_the_headers_gives_no_rows(spark, small_dir):
    assert selections.filter_year(spark, small_dir, year=1999).count() == 0
    assert selections.product_year_rows(spark, small_dir, year=2031).count() == 0
