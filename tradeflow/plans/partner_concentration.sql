-- Herfindahl-Hirschman index of partner shares per flow, reporter and year.
WITH partner_yearly AS (
    SELECT flow, reporter, year, partner, CAST(coalesce(sum(value), 0) AS DECIMAL(30,2)) AS total FROM cells
    WHERE partner IS NOT NULL AND coalesce(regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> 'World', true)
    GROUP BY flow, reporter, year, partner
),
shares AS (
    SELECT *, CASE WHEN sum(total) OVER (PARTITION BY flow, reporter, year) <> 0 THEN total::DOUBLE / (sum(total) OVER (PARTITION BY flow, reporter, year))::DOUBLE * 100 END AS share
    FROM partner_yearly
)
SELECT flow, reporter, year, count(*) FILTER (WHERE total <> 0) AS trading_partners,
       CAST(sum(total) AS DECIMAL(30,2)) AS total,
       CASE WHEN sum(total) > 0 THEN sum(share * share) END AS hhi
FROM shares GROUP BY flow, reporter, year
