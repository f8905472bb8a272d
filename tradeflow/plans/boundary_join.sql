-- Every feature with its country's total, per flow and reporter.
WITH country_totals AS (
    SELECT flow, reporter, country, CAST(coalesce(sum(value), 0) AS DECIMAL(30,2)) AS total
    FROM (SELECT *, regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS country FROM cells)
    WHERE country IS NOT NULL AND country <> 'World'
    GROUP BY flow, reporter, country
),
features AS (
    SELECT file_path, CAST(i - 1 AS INT) AS feature_index, f.properties.name AS name,
           f.properties.iso_code AS iso_code, f.geometry AS geometry
    FROM (SELECT file_path, unnest(features) AS f, generate_subscripts(features, 1) AS i
          FROM boundary_files)
),
groups AS (SELECT DISTINCT flow, reporter FROM country_totals)
SELECT g.flow, g.reporter, f.file_path, f.feature_index, f.name, t.total AS value
FROM groups g CROSS JOIN features f
LEFT JOIN country_totals t
  ON t.flow = g.flow AND t.reporter IS NOT DISTINCT FROM g.reporter AND t.country = f.name
