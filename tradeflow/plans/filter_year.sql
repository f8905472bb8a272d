-- Long rows of 2022.
SELECT flow, reporter, source_file, sheet_row, partner, product, year, value FROM cells WHERE year = 2022
