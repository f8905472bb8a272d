-- Latest-year totals per partner and product with dollar labels.
WITH rows AS (
    SELECT * FROM cells WHERE partner IS NOT NULL AND product IS NOT NULL AND coalesce(regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> 'World', true)
),
latest AS (
    SELECT flow, reporter, partner, max(year) AS year FROM rows GROUP BY flow, reporter, partner
),
latest_totals AS (
    SELECT r.flow, r.reporter, r.partner, r.product, r.year, CAST(coalesce(sum(r.value), 0) AS DECIMAL(30,2)) AS total
    FROM rows r JOIN latest l
      ON r.flow = l.flow AND r.reporter IS NOT DISTINCT FROM l.reporter
     AND r.partner = l.partner AND r.year = l.year
    GROUP BY r.flow, r.reporter, r.partner, r.product, r.year
)
SELECT flow, reporter, partner, product, year, total, '$' || format('{:,.2f}', total::DOUBLE) AS label FROM latest_totals
