-- The first sheet row per trimmed raw ID text; NULL IDs are dropped.
WITH v AS (
  SELECT *, regexp_replace(cnpj, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS cnpj_texto FROM sheet_rows WHERE cnpj IS NOT NULL
)
SELECT cnpj_texto, row_ord, empresa, uf_preco, municipio, item
FROM v
QUALIFY row_number() OVER (PARTITION BY cnpj_texto ORDER BY row_ord) = 1
