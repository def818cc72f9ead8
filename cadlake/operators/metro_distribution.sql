-- Legacy report rows per metropolitan region.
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
  SELECT row_ord, regexp_replace(cnpj, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS CNPJ, empresa, uf_preco, municipio
  FROM sheet_rows WHERE cnpj IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(cnpj, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') ORDER BY row_ord) = 1
),
j AS (
  SELECT f.*, p.cnpj IS NOT NULL AS found,
         p.razao_social AS r_razao_social, p.nome_fantasia AS r_nome_fantasia, p.municipio AS r_municipio,
         p.uf AS r_uf, p.logradouro AS r_logradouro, p.numero AS r_numero, p.bairro AS r_bairro, p.cep AS r_cep,
         p.cnae AS r_cnae, p.cnae_codigo AS r_cnae_codigo, p.natureza_juridica AS r_natureza_juridica,
         p.situacao AS r_situacao, json_extract_string(l.body, '$.data_situacao_cadastral') AS r_data_situacao
  FROM first f
  LEFT JOIN prim p ON p.cnpj = translate(f.CNPJ, './-', '')
  LEFT JOIN latest l ON l.source = 'primary' AND l.cnpj = p.cnpj
),
cand AS (
  SELECT j.row_ord, upper(g.name) AS n, CASE WHEN upper(g.name) = upper(j.r_municipio) THEN -1 ELSE g.ord END AS rk
  FROM j JOIN gaz g ON g.uf = regexp_replace(j.r_uf, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
  WHERE coalesce(upper(j.r_municipio), '') <> '' AND upper(g.name) <> '' AND (upper(g.name) = upper(j.r_municipio) OR contains(upper(g.name), upper(j.r_municipio)) OR contains(upper(j.r_municipio), upper(g.name)))
),
best AS (SELECT row_ord, arg_min(n, rk) AS cidade FROM cand GROUP BY row_ord),
v AS (
  SELECT j.*, coalesce(regexp_replace(j.r_uf, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN (SELECT sigla FROM uf_states), false) AND b.cidade IS NOT NULL AS validated,
         b.cidade
  FROM j LEFT JOIN best b USING (row_ord)
),
w AS (
  SELECT v.*, CASE WHEN validated THEN cidade ELSE r_municipio END AS final_city FROM v
),
tag AS (
  SELECT w.row_ord, min(m.region) AS regiao
  FROM w JOIN met m ON m.catalog = 'v1' AND m.uf = upper(regexp_replace(w.r_uf, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
  WHERE w.validated AND upper(strip_accents(regexp_replace(coalesce(w.final_city, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) <> '' AND m.city <> '' AND (m.city = upper(strip_accents(regexp_replace(coalesce(w.final_city, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) OR contains(m.city, upper(strip_accents(regexp_replace(coalesce(w.final_city, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')))) OR contains(upper(strip_accents(regexp_replace(coalesce(w.final_city, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), m.city))
  GROUP BY w.row_ord
),
rep AS (
SELECT w.row_ord, w.CNPJ,
  coalesce(w.empresa, 'N/A') AS Empresa_Original,
  coalesce(regexp_replace(w.uf_preco, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'N/A') AS UF_Origem,
  coalesce(w.municipio, 'N/A') AS Municipio_Origem,
  coalesce(w.r_razao_social, 'N/A') AS Razao_Social,
  coalesce(w.r_nome_fantasia, 'N/A') AS Nome_Fantasia,
  coalesce(w.final_city, 'N/A') AS Municipio_API,
  coalesce(w.r_uf, 'N/A') AS UF_API,
  CASE WHEN w.validated THEN 'SIM' ELSE 'NAO' END AS Validacao_Municipio,
  CASE WHEN w.validated THEN coalesce(t.regiao, 'N/A') ELSE 'N/A' END AS Regiao_Metropolitana,
  CASE WHEN w.r_uf <> '' AND regexp_replace(w.uf_preco, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = w.r_uf THEN 'SIM' ELSE 'NAO' END AS Match_UF,
  CASE WHEN upper(regexp_replace(w.municipio, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) <> '' AND contains(upper(w.final_city), upper(regexp_replace(w.municipio, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) THEN 'SIM' ELSE 'NAO' END AS Match_Municipio,
  coalesce(w.r_logradouro, 'N/A') AS Logradouro,
  coalesce(w.r_numero, 'N/A') AS Numero,
  coalesce(w.r_bairro, 'N/A') AS Bairro,
  coalesce(w.r_cep, 'N/A') AS CEP,
  coalesce(w.r_cnae, 'N/A') AS CNAE,
  coalesce(w.r_cnae_codigo, 'N/A') AS CNAE_Codigo,
  coalesce(w.r_natureza_juridica, 'N/A') AS Natureza_Juridica,
  CASE WHEN NOT w.found THEN 'ERRO_CONSULTA' WHEN w.r_situacao = 'ATIVA' THEN 'ATIVO' ELSE 'INATIVO' END AS Status,
  coalesce(w.r_data_situacao, 'N/A') AS Data_Situacao,
  TIMESTAMP '2025-01-01 00:00:00' AS Data_Consulta
FROM w LEFT JOIN tag t USING (row_ord)
)

SELECT Regiao_Metropolitana AS regiao, count(*) AS n_rows FROM rep
WHERE Regiao_Metropolitana <> 'N/A' GROUP BY 1 ORDER BY n_rows DESC, regiao
