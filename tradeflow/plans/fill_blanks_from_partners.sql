-- Reported values, with blanks taken from what the partner country reports.
WITH counting AS (
    SELECT flow, reporter, c.text AS country, product_code, year, value
    FROM distinct_cells JOIN stripped c ON c.raw = partner
    WHERE c.text <> 'World' AND reporter IS NOT NULL AND product_code IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY flow, reporter, c.text, product_code, year ORDER BY published_at DESC, source_file DESC) = 1
),
reported AS (
    SELECT flow, reporter, country, product_code, year, CAST(sum(value) AS DECIMAL(30,2)) AS value
    FROM counting GROUP BY flow, reporter, country, product_code, year
)
SELECT r.flow, r.reporter, r.country, r.product_code, r.year, coalesce(r.value, m.value) AS value,
       CASE WHEN r.value IS NOT NULL THEN 'reported' WHEN m.value IS NOT NULL THEN 'partner' ELSE 'none' END AS origin
FROM reported r LEFT JOIN reported m
  ON m.flow <> r.flow AND m.reporter = r.country AND m.country = r.reporter
 AND m.product_code = r.product_code AND m.year = r.year
