-- Map rows: feature geometry, country total and colour class.
WITH country_totals AS (
    SELECT flow, reporter, country, CAST(coalesce(sum(value), 0) AS DECIMAL(30,2)) AS total
    FROM (SELECT *, regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS country FROM cells)
    WHERE country IS NOT NULL AND country <> 'World'
    GROUP BY flow, reporter, country
),
classes AS (
    SELECT *, CASE WHEN hi = lo THEN 1 ELSE 1
        + CAST((total - lo) * 6 >= (hi - lo) * 1 AS INT)
        + CAST((total - lo) * 6 >= (hi - lo) * 2 AS INT)
        + CAST((total - lo) * 6 >= (hi - lo) * 3 AS INT)
        + CAST((total - lo) * 6 >= (hi - lo) * 4 AS INT)
        + CAST((total - lo) * 6 >= (hi - lo) * 5 AS INT) END AS value_class
    FROM (SELECT *, min(total) OVER g AS lo, max(total) OVER g AS hi FROM country_totals
          WINDOW g AS (PARTITION BY flow, reporter))
),
features AS (
    SELECT file_path, CAST(i - 1 AS INT) AS feature_index, f.properties.name AS name,
           f.properties.iso_code AS iso_code, f.geometry AS geometry
    FROM (SELECT file_path, unnest(features) AS f, generate_subscripts(features, 1) AS i
          FROM boundary_files)
),
groups AS (SELECT DISTINCT flow, reporter FROM country_totals)
SELECT g.flow, g.reporter, f.file_path, f.feature_index, f.name, f.geometry,
       c.total AS value, c.value_class
FROM groups g CROSS JOIN features f
LEFT JOIN classes c
  ON c.flow = g.flow AND c.reporter IS NOT DISTINCT FROM g.reporter AND c.country = f.name
