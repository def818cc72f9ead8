-- The first sheet row (smallest row_ord) per cleaned 14-digit ID.
WITH v AS (
  SELECT *, regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS cnpj_limpo FROM sheet_rows
)
SELECT cnpj_limpo, row_ord, cnpj, empresa, uf_preco, municipio, item
FROM v
WHERE length(cnpj_limpo) = 14
QUALIFY row_number() OVER (PARTITION BY cnpj_limpo ORDER BY row_ord) = 1
