-- Sorted product labels per flow.
SELECT DISTINCT flow, product FROM sheets ORDER BY flow NULLS FIRST, product NULLS FIRST
