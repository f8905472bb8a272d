-- Sheet rows set aside, one row per reason.
SELECT flow, source_file, sheet_row, 'missing_partner' AS reason FROM distinct_sheets
WHERE partner IS NULL OR regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = ''
UNION ALL
SELECT flow, source_file, sheet_row, 'missing_product' FROM distinct_sheets
WHERE product IS NULL OR regexp_replace(product, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = ''
UNION ALL
SELECT flow, source_file, sheet_row, 'negative_value' FROM distinct_sheets
WHERE list_min(vals) < 0
