-- The year held by each column header of both sheets.
SELECT flow, header, CAST(regexp_extract(header, '([0-9]{4})', 1) AS INT) AS year
FROM (SELECT 'export' AS flow, column_name AS header FROM (DESCRIBE export_sheet_rows)
      UNION ALL
      SELECT 'import' AS flow, column_name AS header FROM (DESCRIBE import_sheet_rows))
WHERE regexp_matches(header, '[0-9]{4}')
