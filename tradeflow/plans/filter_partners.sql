-- Long rows, all partners and products selected.
SELECT flow, reporter, source_file, sheet_row, partner, product, year, value FROM cells
