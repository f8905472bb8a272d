-- Whole-period total per cleaned country name.
WITH country_totals AS (
    SELECT flow, reporter, country, CAST(coalesce(sum(value), 0) AS DECIMAL(30,2)) AS total
    FROM (SELECT *, regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS country FROM cells)
    WHERE country IS NOT NULL AND country <> 'World'
    GROUP BY flow, reporter, country
)
SELECT flow, reporter, country, total FROM country_totals
