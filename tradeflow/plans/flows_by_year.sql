-- Export and import totals and shares side by side per reporter and year.
WITH yearly AS (
    SELECT flow, reporter, year, CAST(coalesce(sum(value), 0) AS DECIMAL(30,2)) AS total FROM cells WHERE coalesce(regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> 'World', true)
    GROUP BY flow, reporter, year
),
shares AS (
    SELECT flow, reporter, year, total,
           CASE WHEN sum(total) OVER (PARTITION BY flow, reporter) <> 0 THEN total::DOUBLE / (sum(total) OVER (PARTITION BY flow, reporter))::DOUBLE * 100 END AS share_pct
    FROM yearly
)
SELECT reporter, year,
       max(total) FILTER (WHERE flow = 'export') AS export_total,
       max(total) FILTER (WHERE flow = 'import') AS import_total,
       max(share_pct) FILTER (WHERE flow = 'export') AS export_share_pct,
       max(share_pct) FILTER (WHERE flow = 'import') AS import_share_pct
FROM shares GROUP BY reporter, year
