-- Each product's share of its flow and reporter's yearly total.
WITH product_yearly AS (
    SELECT flow, reporter, product, year, CAST(coalesce(sum(value), 0) AS DECIMAL(30,2)) AS total FROM cells
    WHERE coalesce(regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> 'World', true) AND product IS NOT NULL
    GROUP BY flow, reporter, product, year
)
SELECT flow, reporter, product, year, total,
       CASE WHEN sum(total) OVER (PARTITION BY flow, reporter, year) <> 0 THEN total::DOUBLE / (sum(total) OVER (PARTITION BY flow, reporter, year))::DOUBLE * 100 END AS share_pct
FROM product_yearly
