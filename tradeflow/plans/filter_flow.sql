-- Long rows of the export flow.
SELECT flow, reporter, source_file, sheet_row, partner, product, year, value FROM cells WHERE flow = 'export'
