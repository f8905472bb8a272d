-- The long trade table: one row per distinct sheet row and year.
SELECT flow, source_file, sheet_row, year, reporter, partner, product_code, product, value,
       timezone('UTC', published_at) AS published_at
FROM distinct_cells
