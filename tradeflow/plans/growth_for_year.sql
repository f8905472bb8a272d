-- Growth of every series in 2022.
WITH series AS (
    SELECT flow, reporter, partner, product, year, CAST(sum(value) AS DECIMAL(30,2)) AS value
    FROM cells WHERE partner IS NOT NULL AND product IS NOT NULL AND coalesce(regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> 'World', true)
    GROUP BY flow, reporter, partner, product, year
),
carried AS (
    SELECT *, last_value(value IGNORE NULLS) OVER (
        PARTITION BY flow, reporter, partner, product ORDER BY year
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
    FROM series
),
with_prev AS (
    SELECT *, lag(cur) OVER (PARTITION BY flow, reporter, partner, product ORDER BY year) AS prev
    FROM carried
)
SELECT flow, reporter, partner, product, year, value, CASE WHEN prev IS NULL OR cur IS NULL THEN 0.0 WHEN prev = 0 AND cur = 0 THEN 0.0 WHEN prev = 0 AND cur > 0 THEN 'Infinity'::DOUBLE WHEN prev = 0 THEN '-Infinity'::DOUBLE ELSE (cur::DOUBLE / prev::DOUBLE - 1) * 100 END AS growth_pct
FROM with_prev WHERE year = 2022
