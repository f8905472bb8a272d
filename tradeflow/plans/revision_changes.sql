-- Values a later file changed against the previous file of the key.
WITH per_file AS (
    SELECT flow, reporter, regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS partner, product_code, year, source_file,
           published_at, CAST(sum(value) AS DECIMAL(30,2)) AS value
    FROM distinct_cells
    GROUP BY flow, reporter, regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), product_code, year, source_file, published_at
),
paired AS (
    SELECT *, lag(source_file) OVER k AS old_file, lag(value) OVER k AS old_value
    FROM per_file
    WINDOW k AS (PARTITION BY flow, reporter, partner, product_code, year
                 ORDER BY published_at, source_file)
)
SELECT flow, reporter, partner, product_code, year, old_file, source_file AS new_file,
       old_value, value AS new_value
FROM paired WHERE old_file IS NOT NULL AND old_value IS DISTINCT FROM value
