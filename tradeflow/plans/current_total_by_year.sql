-- Yearly flow totals after applying late revisions.
WITH per_file AS (
    SELECT flow, reporter, regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS partner, product_code, year, source_file,
           published_at, CAST(sum(value) AS DECIMAL(30,2)) AS value
    FROM distinct_cells
    GROUP BY flow, reporter, regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), product_code, year, source_file, published_at
),
winners AS (
    SELECT * FROM per_file
    QUALIFY row_number() OVER (PARTITION BY flow, reporter, partner, product_code, year
                               ORDER BY published_at DESC, source_file DESC) = 1
)
SELECT flow, reporter, year, CAST(coalesce(sum(value), 0) AS DECIMAL(30,2)) AS total
FROM winners WHERE partner IS DISTINCT FROM 'World'
GROUP BY flow, reporter, year
