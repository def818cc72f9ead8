-- Legacy-cleaned sheet IDs with no stored page from either page source.
WITH s AS (SELECT row_ord, translate(regexp_replace(cnpj, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), './-', '') AS cnpj FROM sheet_rows)
SELECT cnpj, count(*) AS n_rows, min(row_ord) AS first_row_ord FROM s
WHERE cnpj IS NOT NULL AND cnpj <> ''
  AND cnpj NOT IN (SELECT cnpj FROM registry_pages WHERE source IN ('receita_federal', 'sintegra'))
GROUP BY cnpj
