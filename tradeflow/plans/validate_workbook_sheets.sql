-- Trade sheets and row counts per landed workbook.
WITH delivered AS (
    SELECT source_file,
           count(DISTINCT sheet_row) FILTER (WHERE flow = 'export') AS export_rows,
           count(DISTINCT sheet_row) FILTER (WHERE flow = 'import') AS import_rows
    FROM sheets GROUP BY source_file
)
SELECT w.file_path, w.reporter, timezone('UTC', w.published_at) AS published_at,
       coalesce(list_contains(w.sheet_names, 'importing_markets'), false) AS has_export_sheet,
       coalesce(list_contains(w.sheet_names, 'supplying_markets'), false) AS has_import_sheet,
       CAST(coalesce(d.export_rows, 0) AS BIGINT) AS export_rows,
       CAST(coalesce(d.import_rows, 0) AS BIGINT) AS import_rows,
       CASE WHEN has_export_sheet AND has_import_sheet THEN 'ok'
            WHEN has_export_sheet OR has_import_sheet THEN 'partial'
            ELSE 'no_trade_sheet' END AS status
FROM workbook_files w LEFT JOIN delivered d ON d.source_file = w.file_path
