-- The standard mask when the ID cleans to 14 digits, else the original text.
WITH d AS (
  SELECT row_ord, cnpj, regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS d FROM sheet_rows
)
SELECT row_ord,
       CASE WHEN length(d) = 14
            THEN substr(d, 1, 2) || '.' || substr(d, 3, 3) || '.' || substr(d, 6, 3) || '/' || substr(d, 9, 4) || '-' || substr(d, 13, 2)
            ELSE cnpj END AS cnpj_formatado
FROM d
