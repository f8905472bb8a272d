-- Yearly totals per product counting every row, World lines included.
SELECT flow, reporter, product, year, CAST(coalesce(sum(value), 0) AS DECIMAL(30,2)) AS total
FROM cells WHERE product IS NOT NULL
GROUP BY flow, reporter, product, year
