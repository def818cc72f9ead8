-- Declared state (trimmed, case counts) is an official state code.
SELECT s.row_ord,
       coalesce(regexp_replace(s.uf_preco, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN (SELECT sigla FROM uf_states), false) AS uf_valida
FROM sheet_rows s
