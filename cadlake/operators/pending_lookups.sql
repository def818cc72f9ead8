-- Valid sheet IDs without any primary-source answer, with their row counts.
WITH s AS (
  SELECT row_ord, regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS d FROM sheet_rows
)
SELECT d AS cnpj, count(*) AS n_rows, min(row_ord) AS first_row_ord
FROM s
WHERE length(d) = 14 AND d NOT IN (SELECT cnpj FROM registry_responses WHERE source = 'primary')
GROUP BY d
