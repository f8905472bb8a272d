-- Years each non-empty flow covers, in order.
SELECT DISTINCT flow, year FROM cells ORDER BY flow, year
