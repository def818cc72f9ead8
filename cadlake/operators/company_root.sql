-- First 8 digits of the cleaned ID, NULL when it has fewer.
WITH d AS (
  SELECT row_ord, regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS d FROM sheet_rows
)
SELECT row_ord, CASE WHEN length(d) >= 8 THEN substr(d, 1, 8) END AS cnpj_raiz
FROM d
