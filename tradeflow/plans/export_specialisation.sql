-- Revealed comparative advantage per reporter, product and year.
WITH counting AS (
    SELECT reporter, p.text AS product, year, value
    FROM distinct_cells JOIN stripped c ON c.raw = partner JOIN stripped p ON p.raw = product
    WHERE flow = 'export' AND c.text <> 'World' AND reporter IS NOT NULL AND product_code IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY reporter, c.text, product_code, year ORDER BY published_at DESC, source_file DESC) = 1
),
exports AS (
    SELECT reporter, product, year, CAST(coalesce(sum(value), 0) AS DECIMAL(30,2)) AS exports
    FROM counting GROUP BY reporter, product, year
)
SELECT reporter, product, year, exports,
       CASE WHEN own <> 0 AND everyone <> 0 AND world <> 0
            THEN (CAST(exports AS DOUBLE) / CAST(own AS DOUBLE)) / (CAST(everyone AS DOUBLE) / CAST(world AS DOUBLE)) END AS advantage
FROM (SELECT *, sum(exports) OVER (PARTITION BY reporter, year) AS own,
             sum(exports) OVER (PARTITION BY product, year) AS everyone, sum(exports) OVER (PARTITION BY year) AS world
      FROM exports)
