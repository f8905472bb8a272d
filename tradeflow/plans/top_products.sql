-- The ten largest products per flow and reporter.
WITH product_totals AS (
    SELECT flow, reporter, product, CAST(coalesce(sum(value), 0) AS DECIMAL(30,2)) AS total FROM cells
    WHERE product IS NOT NULL AND coalesce(regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> 'World', true)
    GROUP BY flow, reporter, product
)
SELECT flow, reporter, CAST(rank AS INT) AS rank, product, total
FROM (SELECT *, row_number() OVER (PARTITION BY flow, reporter ORDER BY total DESC, product ASC) AS rank
      FROM product_totals)
WHERE rank <= 10
