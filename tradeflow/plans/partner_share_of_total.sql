-- Each partner's share of its reporter's flow total.
WITH partner_totals AS (
    SELECT flow, reporter, partner, CAST(coalesce(sum(value), 0) AS DECIMAL(30,2)) AS total FROM cells
    WHERE partner IS NOT NULL AND coalesce(regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> 'World', true)
    GROUP BY flow, reporter, partner
)
SELECT flow, reporter, partner, total,
       CASE WHEN sum(total) OVER (PARTITION BY flow, reporter) <> 0 THEN total::DOUBLE / (sum(total) OVER (PARTITION BY flow, reporter))::DOUBLE * 100 END AS share_pct
FROM partner_totals
