-- Boundary names of each trading country, by exact and by loose spelling.
WITH countries AS (
    SELECT DISTINCT text AS country FROM sheets JOIN stripped ON raw = partner WHERE text NOT IN ('', 'World')
),
names AS (
    SELECT DISTINCT f.properties.name AS name FROM (SELECT unnest(features) AS f FROM boundary_files)
    WHERE f.properties.name IS NOT NULL
),
spelled AS (
    SELECT name, regexp_replace(lower(trim(regexp_replace(name,
        '[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'))),
        ' rep\.$', ', republic of') AS spelling
    FROM (SELECT name FROM names UNION SELECT country FROM countries)
)
SELECT country, country AS boundary_name, 'exact' AS match FROM countries WHERE country IN (SELECT name FROM names)
UNION ALL
SELECT c.country, n.name, CASE WHEN n.name IS NULL THEN 'none' ELSE 'loose' END
FROM countries c JOIN spelled s ON s.name = c.country
LEFT JOIN (SELECT name, spelling FROM names JOIN spelled USING (name)) n ON n.spelling = s.spelling
WHERE c.country NOT IN (SELECT name FROM names)
