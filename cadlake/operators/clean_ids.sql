-- Every raw sheet ID reduced to its ASCII digits; NULL gives ''.
SELECT row_ord, regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS cnpj_limpo
FROM sheet_rows
