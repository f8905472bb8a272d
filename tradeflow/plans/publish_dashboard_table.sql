-- The dashboard's yearly totals, by country and by product, from sound rows of the latest files.
WITH sound AS (
    SELECT s.flow, s.reporter, s.source_file, s.published_at, s.product_code, c.text AS country, p.text AS product,
           unnest(range(2013, 2023)) AS year, unnest(vals) AS value
    FROM distinct_sheets s JOIN stripped c ON c.raw = s.partner JOIN stripped p ON p.raw = s.product
    JOIN stripped k ON k.raw = s.product_code
    WHERE c.text NOT IN ('', 'World') AND p.text <> '' AND k.text <> '' AND coalesce(list_min(vals), 0) >= 0
),
counting AS (
    SELECT * FROM sound
    QUALIFY rank() OVER (PARTITION BY flow, reporter, country, product_code, year ORDER BY published_at DESC, source_file DESC) = 1
)
SELECT flow, reporter, CAST(year AS INT) AS year, panel, item, CAST(coalesce(sum(value), 0) AS DECIMAL(30,2)) AS total
FROM (SELECT flow, reporter, year, value, 'year' AS panel, '' AS item FROM counting
      UNION ALL SELECT flow, reporter, year, value, 'product', product FROM counting
      UNION ALL SELECT flow, reporter, year, value, 'country', country FROM counting)
GROUP BY flow, reporter, year, panel, item
