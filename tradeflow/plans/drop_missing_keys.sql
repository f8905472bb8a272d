-- Long rows that name a partner.
SELECT flow, reporter, source_file, sheet_row, partner, product, year, value FROM cells WHERE partner IS NOT NULL
