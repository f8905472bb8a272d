-- Partner and product pairs on several rows of one sheet.
SELECT flow, source_file, partner, product_code, count(DISTINCT sheet_row) AS row_count,
       CAST(min(sheet_row) AS INT) AS first_row, CAST(max(sheet_row) AS INT) AS last_row
FROM sheets GROUP BY flow, source_file, partner, product_code
HAVING count(DISTINCT sheet_row) >= 2
