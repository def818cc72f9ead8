-- Declared city against the validated resolved city, per valid sheet row.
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
),
rec AS (
  SELECT cnpj, uf, municipio FROM prim
  UNION ALL
  SELECT cnpj, uf, municipio FROM fb WHERE cnpj NOT IN (SELECT cnpj FROM prim)
),
v AS (
  SELECT s.row_ord, s.uf_preco, s.municipio, r.uf AS r_uf, r.municipio AS r_municipio
  FROM (SELECT row_ord, uf_preco, municipio, regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS d FROM sheet_rows WHERE length(regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g')) = 14) s
  LEFT JOIN rec r ON r.cnpj = s.d
), gaz AS (
  SELECT uf, CAST(i - 1 AS INTEGER) AS ord, arr[i].nome AS name,
         upper(strip_accents(regexp_replace(coalesce(arr[i].nome, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS name_folded
  FROM (
    SELECT uf, from_json(body, '[{"nome":"VARCHAR"}]') AS arr
    FROM city_lists
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
  ), LATERAL (SELECT unnest(range(1, len(arr) + 1)) AS i)
),
k AS (SELECT DISTINCT upper(regexp_replace(r_uf, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS st, upper(strip_accents(regexp_replace(coalesce(r_municipio, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS c FROM v),
cand AS (
  SELECT k.st, k.c, g.name_folded, CASE WHEN g.name_folded = k.c THEN -1 ELSE g.ord END AS rk
  FROM k JOIN gaz g ON g.uf = k.st
  WHERE k.c <> '' AND g.name_folded <> '' AND (g.name_folded = k.c OR contains(g.name_folded, k.c) OR contains(k.c, g.name_folded))
),
best AS (SELECT st, c, arg_min(name_folded, rk) AS cidade FROM cand GROUP BY 1, 2)
SELECT v.row_ord,
       upper(strip_accents(regexp_replace(coalesce(v.municipio, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) <> '' AND upper(strip_accents(regexp_replace(coalesce(v.municipio, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) = upper(strip_accents(regexp_replace(coalesce(coalesce(b.cidade, v.r_municipio), ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS match_municipio
FROM v LEFT JOIN best b ON b.st = upper(regexp_replace(v.r_uf, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AND b.c = upper(strip_accents(regexp_replace(coalesce(v.r_municipio, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')))
