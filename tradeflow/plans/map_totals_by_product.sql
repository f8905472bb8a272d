-- Country totals and colour classes for every single product.
WITH totals AS (
    SELECT flow, reporter, product, text AS country, CAST(coalesce(sum(value), 0) AS DECIMAL(30,2)) AS total
    FROM cells JOIN stripped ON raw = partner
    WHERE text <> 'World' AND product IS NOT NULL
    GROUP BY flow, reporter, product, text
)
SELECT flow, reporter, product, country, total,
       CASE WHEN hi = lo THEN 1
            ELSE 1 + len(list_filter([1, 2, 3, 4, 5], lambda k: (total - lo) * 6 >= (hi - lo) * k)) END AS value_class
FROM (SELECT *, min(total) OVER g AS lo, max(total) OVER g AS hi FROM totals
      WINDOW g AS (PARTITION BY flow, reporter, product))
