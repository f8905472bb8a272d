"""Every report and job by name, for tools that pick one at run time."""

from __future__ import annotations

from tradeflow.plans import (
    dashboard,
    drilldown,
    geo,
    ingest,
    overview,
    partners,
    quality,
    revisions,
    selections,
    streams,
)

REPORTS = {
    # Overview
    "total_by_year": overview.total_by_year,
    "share_by_year": overview.share_by_year,
    "overview_by_year": overview.overview_by_year,
    "flows_by_year": overview.flows_by_year,
    "trade_balance_by_year": overview.trade_balance_by_year,
    "growth_of_yearly_totals": overview.growth_of_yearly_totals,
    "total_by_year_product": overview.total_by_year_product,
    "overview_product_breakdown": overview.overview_product_breakdown,
    "product_share_by_year": overview.product_share_by_year,
    "export_specialisation": dashboard.export_specialisation,
    # Countries
    "top_partners": partners.top_partners,
    "top_partners_by_year": partners.top_partners_by_year,
    "top_products": partners.top_products,
    "total_by_partner": partners.total_by_partner,
    "partner_share_of_total": partners.partner_share_of_total,
    "partner_concentration": partners.partner_concentration,
    "mirror_flows": partners.mirror_flows,
    "total_by_country": partners.total_by_country,
    "value_classes": partners.value_classes,
    "map_totals_by_product": partners.map_totals_by_product,
    "distinct_partners": partners.distinct_partners,
    "distinct_products": partners.distinct_products,
    "clean_country": partners.clean_country,
    "partner_label_variants": partners.partner_label_variants,
    "boundary_join": geo.boundary_join,
    "country_map_data": geo.country_map_data,
    "unmatched_map_names": geo.unmatched_map_names,
    "map_name_crosswalk": geo.map_name_crosswalk,
    # Drill-down
    "growth_rates": drilldown.growth_rates,
    "growth_rates_no_carry": drilldown.growth_rates_no_carry,
    "growth_for_year": drilldown.growth_for_year,
    "partner_drilldown": drilldown.partner_drilldown,
    "latest_year_summary": drilldown.latest_year_summary,
    "format_currency": drilldown.format_currency_labels,
    "sort_series": drilldown.sort_series,
    "partner_year_totals": drilldown.partner_year_totals,
    "product_matrix": drilldown.product_matrix,
    "partner_matrix": drilldown.partner_matrix,
    "pivot_products": drilldown.pivot_product_totals,
    "unpivot_products": drilldown.unpivot_product_matrix,
    # Selections
    "filter_flow": selections.filter_flow,
    "filter_products": selections.filter_products,
    "filter_partners": selections.filter_partners,
    "filter_year": selections.filter_year,
    "exclude_aggregate": selections.exclude_aggregate,
    "drop_missing_keys": selections.drop_missing_keys,
    "country_rows": selections.country_rows,
    "product_year_rows": selections.product_year_rows,
    "partner_year_rows": selections.partner_year_rows,
    # Ingest, revisions and quality
    "ingest_trade_workbooks": ingest.ingest_trade_workbooks,
    "row_totals": ingest.row_totals,
    "unpivot_years": ingest.unpivot_years,
    "select_value_columns": ingest.select_value_columns,
    "extract_year": ingest.extract_year,
    "distinct_years": ingest.distinct_years,
    "ingest_boundaries": geo.ingest_boundaries,
    "upsert_revised_workbooks": revisions.upsert_revised_workbooks,
    "refresh_from_workbook_files": revisions.refresh_from_workbook_files,
    "current_total_by_year": revisions.current_total_by_year,
    "fill_blanks_from_partners": dashboard.fill_blanks_from_partners,
    "publish_dashboard_table": dashboard.publish_dashboard_table,
    "revision_changes": revisions.revision_changes,
    "validate_workbook_sheets": quality.validate_workbook_sheets,
    "quarantine_sheet_rows": quality.quarantine_sheet_rows,
    "duplicate_partner_product_rows": quality.duplicate_partner_product_rows,
    "world_row_reconciliation": quality.world_row_reconciliation,
    # Streaming, run until the landed files are drained
    "stream_trade_workbooks": streams.stream_trade_workbooks,
    "stream_year_totals": streams.stream_year_totals,
    "stream_upsert_revisions": streams.stream_upsert_revisions,
}
