-- Sorted distinct states and situations of each group's other establishments.
WITH latest AS (
  SELECT * FROM registry_responses
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
  QUALIFY row_number() OVER (PARTITION BY source, cnpj ORDER BY fetched_at DESC, response_id DESC) = 1
), ids AS (SELECT DISTINCT regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS cnpj FROM sheet_rows WHERE length(regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g')) = 14),
ent AS (
  SELECT l.cnpj AS cnpj_consultado, json_extract_string(l.body, '$.company.name') AS razao_social, e.b, e.i
  FROM latest l JOIN ids USING (cnpj),
  LATERAL (SELECT unnest(json_extract(l.body, '$.company.branches[*]')) AS b, generate_subscripts(json_extract(l.body, '$.company.branches[*]'), 1) AS i) e
  WHERE l.source = 'fallback'
),
x AS (
  SELECT cnpj_consultado, json_extract_string(b, '$.taxId') AS cnpj,
         CASE WHEN json_extract(b, '$.head') = 'true' THEN 'MATRIZ' ELSE 'FILIAL' END AS tipo,
         razao_social, json_extract_string(b, '$.alias') AS nome_fantasia,
         json_extract_string(b, '$.status.text') AS situacao,
         json_extract_string(b, '$.address.street') AS logradouro, json_extract_string(b, '$.address.number') AS numero,
         json_extract_string(b, '$.address.details') AS complemento, json_extract_string(b, '$.address.district') AS bairro,
         json_extract_string(b, '$.address.city') AS municipio, json_extract_string(b, '$.address.state') AS uf,
         json_extract_string(b, '$.address.zip') AS cep, i
  FROM ent
),
exp AS (
  SELECT * EXCLUDE (i), CASE WHEN logradouro IS NULL OR logradouro = '' THEN 'N/A' ELSE logradouro END || ', ' || CASE WHEN numero IS NULL OR numero = '' THEN 'N/A' ELSE numero END || CASE WHEN complemento IS NULL OR complemento = '' THEN '' ELSE ' ' || complemento END || ' - ' || CASE WHEN bairro IS NULL OR bairro = '' THEN 'N/A' ELSE bairro END || ' - ' || CASE WHEN municipio IS NULL OR municipio = '' THEN 'N/A' ELSE municipio END || '/' || CASE WHEN uf IS NULL OR uf = '' THEN 'N/A' ELSE uf END || ' - CEP: ' || CASE WHEN cep IS NULL OR cep = '' THEN 'N/A' ELSE cep END AS endereco_completo
  FROM x WHERE cnpj IS NOT NULL AND cnpj <> '' AND cnpj <> cnpj_consultado
  QUALIFY row_number() OVER (PARTITION BY cnpj_consultado, cnpj ORDER BY i) = 1
)
SELECT cnpj_consultado,
       list_sort(coalesce(list(DISTINCT uf) FILTER (WHERE uf IS NOT NULL AND uf <> ''), [])) AS ufs,
       list_sort(coalesce(list(DISTINCT situacao) FILTER (WHERE situacao IS NOT NULL), [])) AS situacoes
FROM exp GROUP BY 1
