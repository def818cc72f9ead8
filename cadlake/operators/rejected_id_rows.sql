-- Sheet rows whose ID does not clean to 14 digits, with the reason.
WITH d AS (
  SELECT row_ord, source_file, sheet_row, cnpj,
         CAST(length(regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g')) AS INTEGER) AS digits
  FROM sheet_rows
)
SELECT row_ord, source_file, sheet_row, cnpj,
       CASE WHEN cnpj IS NULL THEN 'nulo' WHEN digits = 0 THEN 'vazio' WHEN digits < 14 THEN 'curto' ELSE 'longo' END AS reason,
       digits
FROM d
WHERE cnpj IS NULL OR digits <> 14
