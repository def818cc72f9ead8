-- Trimmed raw ID with only '.', '/' and '-' removed; NULL stays NULL.
SELECT row_ord, translate(regexp_replace(cnpj, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), './-', '') AS cnpj_limpo
FROM sheet_rows
