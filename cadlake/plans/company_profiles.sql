-- One profile per valid sheet ID with a primary record.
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
), stats AS (
  SELECT ids.cnpj AS cnpj_consultado, count(e.cnpj) AS establishments,
         count(e.cnpj) FILTER (WHERE upper(regexp_replace(e.situacao, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'ATIVA') AS active,
         count(e.cnpj) FILTER (WHERE e.tipo = 'FILIAL') AS branches,
         count(DISTINCT CASE WHEN e.uf <> '' THEN e.uf END) AS states
  FROM ids LEFT JOIN exp e ON e.cnpj_consultado = ids.cnpj GROUP BY 1
), prim AS (
  SELECT cnpj,
    json_extract_string(body, '$.razao_social') AS razao_social,
    json_extract_string(body, '$.nome_fantasia') AS nome_fantasia,
    json_extract_string(body, '$.municipio') AS municipio,
    json_extract_string(body, '$.uf') AS uf,
    json_extract_string(body, '$.logradouro') AS logradouro,
    json_extract_string(body, '$.numero') AS numero,
    json_extract_string(body, '$.complemento') AS complemento,
    json_extract_string(body, '$.bairro') AS bairro,
    json_extract_string(body, '$.cep') AS cep,
    json_extract_string(body, '$.cnae_fiscal_descricao') AS cnae,
    json_extract_string(body, '$.cnae_fiscal') AS cnae_codigo,
    coalesce(json_extract_string(body, '$.natureza_juridica_descricao'), json_extract_string(body, '$.natureza_juridica')) AS natureza_juridica,
    coalesce(json_extract_string(body, '$.descricao_situacao_cadastral'), json_extract_string(body, '$.status')) AS situacao,
    CASE WHEN regexp_full_match(json_extract_string(body, '$.data_inicio_atividade'), '\d{4}-\d{2}-\d{2}')
         THEN TRY_CAST(json_extract_string(body, '$.data_inicio_atividade') AS DATE) END AS data_inicio_atividade,
    json_extract_string(body, '$.porte') AS porte,
    TRY_CAST(json_extract_string(body, '$.capital_social') AS DECIMAL(18, 2)) AS capital_social,
    json_extract_string(body, '$.email') AS email,
    json_extract_string(body, '$.ddd_telefone_1') AS telefone,
    CASE WHEN json_type(body, '$.identificador_matriz_filial') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(body, '$.identificador_matriz_filial') AS INTEGER) END AS matriz_filial,
    coalesce(from_json(json_extract(body, '$.cnaes_secundarios'), '[{"codigo":"VARCHAR","descricao":"VARCHAR"}]'), []) AS cnaes_secundarios
  FROM latest WHERE source = 'primary'
), gaz AS (
  SELECT uf, CAST(i - 1 AS INTEGER) AS ord, arr[i].nome AS name,
         upper(strip_accents(regexp_replace(coalesce(arr[i].nome, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS name_folded
  FROM (
    SELECT uf, from_json(body, '[{"nome":"VARCHAR"}]') AS arr
    FROM city_lists
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
  ), LATERAL (SELECT unnest(range(1, len(arr) + 1)) AS i)
),
r AS (SELECT p.* FROM prim p JOIN ids USING (cnpj)),
cand AS (
  SELECT r.cnpj, upper(g.name) AS n, CASE WHEN upper(g.name) = upper(r.municipio) THEN -1 ELSE g.ord END AS rk
  FROM r JOIN gaz g ON g.uf = regexp_replace(r.uf, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
  WHERE coalesce(upper(r.municipio), '') <> '' AND upper(g.name) <> '' AND (upper(g.name) = upper(r.municipio) OR contains(upper(g.name), upper(r.municipio)) OR contains(upper(r.municipio), upper(g.name)))
),
best AS (SELECT cnpj, arg_min(n, rk) AS cidade FROM cand GROUP BY cnpj)
SELECT r.cnpj, r.razao_social, r.situacao,
       CASE WHEN r.matriz_filial = 1 THEN 'MATRIZ' ELSE 'FILIAL' END AS tipo,
       substr(r.cnpj, 1, 8) AS cnpj_raiz,
       CASE WHEN r.logradouro IS NULL OR r.logradouro = '' THEN 'N/A' ELSE r.logradouro END || ', ' || CASE WHEN r.numero IS NULL OR r.numero = '' THEN 'N/A' ELSE r.numero END || CASE WHEN r.complemento IS NULL OR r.complemento = '' THEN '' ELSE ' ' || r.complemento END || ' - ' || CASE WHEN r.bairro IS NULL OR r.bairro = '' THEN 'N/A' ELSE r.bairro END || ' - ' || CASE WHEN r.municipio IS NULL OR r.municipio = '' THEN 'N/A' ELSE r.municipio END || '/' || CASE WHEN r.uf IS NULL OR r.uf = '' THEN 'N/A' ELSE r.uf END || ' - CEP: ' || CASE WHEN r.cep IS NULL OR r.cep = '' THEN 'N/A' ELSE r.cep END AS endereco,
       b.cidade AS cidade_validada,
       CAST(len(r.cnaes_secundarios) AS INTEGER) AS n_secundarios,
       s.establishments, s.active, s.branches, s.states
FROM r LEFT JOIN best b USING (cnpj) LEFT JOIN stats s ON s.cnpj_consultado = r.cnpj
