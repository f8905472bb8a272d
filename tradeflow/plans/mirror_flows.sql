-- Each country pair's trade as the exporter and the importer report it.
WITH pair_totals AS (
    SELECT flow, reporter, country, year, CAST(coalesce(sum(value), 0) AS DECIMAL(30,2)) AS total
    FROM (SELECT *, regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS country FROM cells)
    WHERE country IS NOT NULL AND country <> 'World' AND reporter IS NOT NULL
    GROUP BY flow, reporter, country, year
),
exports AS (
    SELECT reporter AS exporter, country AS importer, year, total AS export_reported
    FROM pair_totals WHERE flow = 'export'
),
imports AS (
    SELECT country AS exporter, reporter AS importer, year, total AS import_reported
    FROM pair_totals WHERE flow = 'import'
)
SELECT coalesce(e.exporter, i.exporter) AS exporter, coalesce(e.importer, i.importer) AS importer,
       coalesce(e.year, i.year) AS year, e.export_reported, i.import_reported,
       CAST(e.export_reported - i.import_reported AS DECIMAL(31,2)) AS gap
FROM exports e FULL OUTER JOIN imports i
  ON e.exporter = i.exporter AND e.importer = i.importer AND e.year = i.year
