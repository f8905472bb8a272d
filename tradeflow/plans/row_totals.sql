-- Each distinct sheet row with its total over all years.
SELECT flow, source_file, sheet_row, partner, product,
       CAST(coalesce(list_sum(vals), 0) AS DECIMAL(30,2)) AS row_total
FROM distinct_sheets
