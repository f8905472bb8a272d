-- Yearly product totals over all partners, without World lines.
SELECT flow, reporter, product, year, CAST(coalesce(sum(value), 0) AS DECIMAL(30,2)) AS total FROM cells WHERE coalesce(regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> 'World', true)
GROUP BY flow, reporter, product, year
