-- Yearly totals and shares counting every row, World lines included.
WITH yearly AS (
    SELECT flow, reporter, year, CAST(coalesce(sum(value), 0) AS DECIMAL(30,2)) AS total FROM cells GROUP BY flow, reporter, year
)
SELECT flow, reporter, year, total,
       CASE WHEN sum(total) OVER (PARTITION BY flow, reporter) <> 0 THEN total::DOUBLE / (sum(total) OVER (PARTITION BY flow, reporter))::DOUBLE * 100 END AS share_pct
FROM yearly
