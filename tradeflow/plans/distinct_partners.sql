-- Sorted partner labels per flow and reporter without World lines.
SELECT DISTINCT flow, reporter, partner FROM sheets WHERE coalesce(regexp_replace(partner, '^[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> 'World', true)
ORDER BY flow NULLS FIRST, reporter NULLS FIRST, partner NULLS FIRST
