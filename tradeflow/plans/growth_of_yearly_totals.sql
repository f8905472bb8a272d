-- Year-on-year change of yearly flow totals per reporter, without World lines.
WITH yearly AS (
    SELECT flow, reporter, year, CAST(coalesce(sum(value), 0) AS DECIMAL(30,2)) AS total FROM cells WHERE coalesce(regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> 'World', true)
    GROUP BY flow, reporter, year
)
SELECT flow, reporter, year, total, CASE WHEN prev IS NULL OR total IS NULL THEN 0.0 WHEN prev = 0 AND total = 0 THEN 0.0 WHEN prev = 0 AND total > 0 THEN 'Infinity'::DOUBLE WHEN prev = 0 THEN '-Infinity'::DOUBLE ELSE (total::DOUBLE / prev::DOUBLE - 1) * 100 END AS growth_pct
FROM (SELECT *, lag(total) OVER (PARTITION BY flow, reporter ORDER BY year) AS prev FROM yearly)
