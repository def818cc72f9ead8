-- Sheet rows whose ID cleans to exactly 14 digits.
SELECT row_ord, cnpj_limpo
FROM (SELECT row_ord, regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS cnpj_limpo FROM sheet_rows)
WHERE length(cnpj_limpo) = 14
