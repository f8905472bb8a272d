-- Countries with no feature and feature names with no trade, per flow.
WITH countries AS (
    SELECT flow, country, CAST(coalesce(sum(value), 0) AS DECIMAL(30,2)) AS total
    FROM (SELECT *, regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS country FROM cells)
    WHERE country IS NOT NULL AND country <> 'World'
    GROUP BY flow, country
),
features AS (
    SELECT file_path, CAST(i - 1 AS INT) AS feature_index, f.properties.name AS name,
           f.properties.iso_code AS iso_code, f.geometry AS geometry
    FROM (SELECT file_path, unnest(features) AS f, generate_subscripts(features, 1) AS i
          FROM boundary_files)
),
names AS (SELECT DISTINCT name FROM features WHERE name IS NOT NULL),
flows AS (SELECT * FROM (VALUES ('export'), ('import')) v(flow))
SELECT c.flow, 'no_feature' AS side, c.country AS name, c.total
FROM countries c WHERE c.country NOT IN (SELECT name FROM names)
UNION ALL
SELECT fl.flow, 'no_trade' AS side, n.name, CAST(NULL AS DECIMAL(30,2)) AS total
FROM flows fl CROSS JOIN names n
WHERE NOT EXISTS (SELECT 1 FROM countries c WHERE c.flow = fl.flow AND c.country = n.name)
