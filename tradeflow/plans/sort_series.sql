-- Series values in global order.
WITH series AS (
    SELECT flow, reporter, partner, product, year, CAST(sum(value) AS DECIMAL(30,2)) AS value
    FROM cells WHERE partner IS NOT NULL AND product IS NOT NULL AND coalesce(regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> 'World', true)
    GROUP BY flow, reporter, partner, product, year
)
SELECT flow, reporter, product, year, partner, value FROM series
ORDER BY flow NULLS FIRST, reporter NULLS FIRST, product NULLS FIRST, year NULLS FIRST, partner NULLS FIRST
