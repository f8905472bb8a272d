-- Both sheets as wide rows (vals holds the cells of 2013..2022), their
-- distinct rows, one long row per cell, and each label without outer white space.
WITH sheets AS (
    SELECT 'export' AS flow, source_file, sheet_row, reporter, importers AS partner,
           product_code, product_description AS product, published_at,
           [exported_value_in_2013, exported_value_in_2014, exported_value_in_2015, exported_value_in_2016, exported_value_in_2017, exported_value_in_2018, exported_value_in_2019, exported_value_in_2020, exported_value_in_2021, exported_value_in_2022] AS vals
    FROM export_sheet_rows
    UNION ALL
    SELECT 'import' AS flow, source_file, sheet_row, reporter, exporters AS partner,
           product_code, product_description AS product, published_at,
           [imported_value_in_2013, imported_value_in_2014, imported_value_in_2015, imported_value_in_2016, imported_value_in_2017, imported_value_in_2018, imported_value_in_2019, imported_value_in_2020, imported_value_in_2021, imported_value_in_2022] AS vals
    FROM import_sheet_rows
),
distinct_sheets AS (
    SELECT DISTINCT * FROM sheets
),
cells AS (
    SELECT * EXCLUDE (vals), unnest(range(2013, 2023)) AS year, unnest(vals) AS value
    FROM sheets
),
distinct_cells AS (
    SELECT * EXCLUDE (vals), unnest(range(2013, 2023)) AS year, unnest(vals) AS value
    FROM distinct_sheets
),
stripped AS (
    SELECT raw, regexp_replace(raw, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS text
    FROM (SELECT partner AS raw FROM sheets UNION SELECT product FROM sheets UNION SELECT product_code FROM sheets)
)
