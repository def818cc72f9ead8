-- Every upload date's rows enriched on their own, appended into one result.
WITH latest AS (
  SELECT * FROM registry_responses
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
  QUALIFY row_number() OVER (PARTITION BY source, cnpj ORDER BY fetched_at DESC, response_id DESC) = 1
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
), fb AS (
  SELECT cnpj,
    coalesce(json_extract_string(body, '$.company.name'), json_extract_string(body, '$.alias')) AS razao_social,
    json_extract_string(body, '$.alias') AS nome_fantasia,
    json_extract_string(body, '$.address.city') AS municipio,
    json_extract_string(body, '$.address.state') AS uf,
    json_extract_string(body, '$.address.street') AS logradouro,
    json_extract_string(body, '$.address.number') AS numero,
    json_extract_string(body, '$.address.details') AS complemento,
    json_extract_string(body, '$.address.district') AS bairro,
    json_extract_string(body, '$.address.zip') AS cep,
    json_extract_string(body, '$.mainActivity.text') AS cnae,
    json_extract_string(body, '$.mainActivity.id') AS cnae_codigo,
    json_extract_string(body, '$.company.nature.text') AS natureza_juridica,
    json_extract_string(body, '$.status.text') AS situacao,
    CASE WHEN regexp_full_match(json_extract_string(body, '$.founded'), '\d{4}-\d{2}-\d{2}')
         THEN TRY_CAST(json_extract_string(body, '$.founded') AS DATE) END AS data_inicio_atividade,
    json_extract_string(body, '$.company.size.text') AS porte,
    TRY_CAST(json_extract_string(body, '$.company.equity') AS DECIMAL(18, 2)) AS capital_social,
    CAST(NULL AS VARCHAR) AS email,
    CAST(NULL AS VARCHAR) AS telefone
  FROM latest WHERE source = 'fallback'
), gaz AS (
  SELECT uf, CAST(i - 1 AS INTEGER) AS ord, arr[i].nome AS name,
         upper(strip_accents(regexp_replace(coalesce(arr[i].nome, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS name_folded
  FROM (
    SELECT uf, from_json(body, '[{"nome":"VARCHAR"}]') AS arr
    FROM city_lists
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
  ), LATERAL (SELECT unnest(range(1, len(arr) + 1)) AS i)
),
met AS (
  SELECT catalog, upper(regexp_replace(uf, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS uf, upper(strip_accents(regexp_replace(coalesce(city, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS city, region FROM metro_catalog
),
first AS (
  SELECT CAST(uploaded_at AS DATE) AS batch_date, row_ord, regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS cnpj_limpo, empresa, uf_preco, municipio FROM sheet_rows
  WHERE length(regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g')) = 14
  QUALIFY row_number() OVER (PARTITION BY CAST(uploaded_at AS DATE), regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') ORDER BY row_ord) = 1
),
rec AS (
  SELECT 'brasilapi_v2' AS fonte, * EXCLUDE (matriz_filial, cnaes_secundarios) FROM prim
  UNION ALL BY NAME
  SELECT 'consulta_publica_v2' AS fonte, * FROM fb WHERE cnpj NOT IN (SELECT cnpj FROM prim)
),
j AS (
  SELECT f.*, r.fonte, r.razao_social, r.nome_fantasia, r.municipio AS r_municipio, r.logradouro, r.numero,
         r.complemento, r.bairro, r.cep, r.cnae, r.cnae_codigo, r.natureza_juridica, r.situacao,
         r.data_inicio_atividade, r.porte, r.capital_social, r.email, r.telefone,
         upper(regexp_replace(r.uf, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS uf_api, upper(strip_accents(regexp_replace(coalesce(r.municipio, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS c
  FROM first f LEFT JOIN rec r ON r.cnpj = f.cnpj_limpo
),
cand AS (
  SELECT j.batch_date, j.cnpj_limpo, g.name_folded, CASE WHEN g.name_folded = j.c THEN -1 ELSE g.ord END AS rk
  FROM j JOIN gaz g ON g.uf = j.uf_api
  WHERE j.c <> '' AND g.name_folded <> '' AND (g.name_folded = j.c OR contains(g.name_folded, j.c) OR contains(j.c, g.name_folded))
),
best AS (SELECT batch_date, cnpj_limpo, arg_min(name_folded, rk) AS cidade FROM cand GROUP BY 1, 2),
w AS (
  SELECT j.*, b.cidade, coalesce(b.cidade, j.r_municipio) AS municipio_api
  FROM j LEFT JOIN best b USING (batch_date, cnpj_limpo)
),
tag AS (
  SELECT w.batch_date, w.cnpj_limpo, min(m.region) AS regiao
  FROM w JOIN met m ON m.catalog = 'v2' AND m.uf = w.uf_api
  WHERE upper(strip_accents(regexp_replace(coalesce(w.municipio_api, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) <> '' AND m.city <> '' AND (m.city = upper(strip_accents(regexp_replace(coalesce(w.municipio_api, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) OR contains(m.city, upper(strip_accents(regexp_replace(coalesce(w.municipio_api, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')))) OR contains(upper(strip_accents(regexp_replace(coalesce(w.municipio_api, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), m.city))
  GROUP BY 1, 2
),
rep AS (
SELECT w.batch_date, w.row_ord, w.cnpj_limpo,
  substr(w.cnpj_limpo, 1, 2) || '.' || substr(w.cnpj_limpo, 3, 3) || '.' || substr(w.cnpj_limpo, 6, 3) || '/' || substr(w.cnpj_limpo, 9, 4) || '-' || substr(w.cnpj_limpo, 13, 2) AS CNPJ_V2,
  coalesce(w.empresa, 'N/A') AS Empresa_Original_V2,
  coalesce(upper(regexp_replace(w.uf_preco, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), 'N/A') AS UF_Origem_V2,
  coalesce(w.municipio, 'N/A') AS Municipio_Origem_V2,
  coalesce(w.razao_social, 'N/A') AS Razao_Social_V2,
  coalesce(w.nome_fantasia, 'N/A') AS Nome_Fantasia_V2,
  coalesce(w.municipio_api, 'N/A') AS Municipio_API_V2,
  coalesce(w.uf_api, 'N/A') AS UF_API_V2,
  CASE WHEN w.cidade IS NOT NULL THEN 'SIM' ELSE 'NAO' END AS Validacao_Municipio_V2,
  coalesce(t.regiao, 'N/A') AS Regiao_Metropolitana_V2,
  CASE WHEN w.uf_api <> '' AND upper(regexp_replace(w.uf_preco, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = w.uf_api THEN 'SIM' ELSE 'NAO' END AS Match_UF_V2,
  CASE WHEN upper(strip_accents(regexp_replace(coalesce(w.municipio, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) <> '' AND upper(strip_accents(regexp_replace(coalesce(w.municipio, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) = upper(strip_accents(regexp_replace(coalesce(w.municipio_api, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) THEN 'SIM' ELSE 'NAO' END AS Match_Municipio_V2,
  coalesce(w.logradouro, 'N/A') AS Logradouro_V2,
  coalesce(w.numero, 'N/A') AS Numero_V2,
  coalesce(w.complemento, 'N/A') AS Complemento_V2,
  coalesce(w.bairro, 'N/A') AS Bairro_V2,
  coalesce(w.cep, 'N/A') AS CEP_V2,
  coalesce(w.cnae, 'N/A') AS CNAE_Principal_V2,
  coalesce(w.cnae_codigo, 'N/A') AS CNAE_Principal_Codigo_V2,
  coalesce(w.natureza_juridica, 'N/A') AS Natureza_Juridica_V2,
  coalesce(w.situacao, 'N/A') AS Situacao_Cadastral_V2,
  w.data_inicio_atividade AS Data_Inicio_Atividade_V2,
  coalesce(w.porte, 'N/A') AS Porte_V2,
  w.capital_social AS Capital_Social_V2,
  coalesce(w.email, 'N/A') AS Email_V2,
  coalesce(w.telefone, 'N/A') AS Telefone_V2,
  CASE WHEN w.fonte IS NOT NULL THEN 'encontrado' ELSE 'nao_encontrado' END AS Status_Busca_V2,
  coalesce(w.fonte, 'nenhuma') AS Fonte_V2,
  TIMESTAMP '2025-01-01 00:00:00' AS Data_Consulta_V2
FROM w LEFT JOIN tag t USING (batch_date, cnpj_limpo)
)
SELECT batch_date, cnpj_limpo, row_ord, CNPJ_V2, UF_Origem_V2, Match_UF_V2, Match_Municipio_V2, Fonte_V2 FROM rep
