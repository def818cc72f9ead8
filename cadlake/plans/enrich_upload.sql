-- Every uploaded row with its primary record, city validation, state comparison and activities text.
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
cand AS (
  SELECT p.cnpj, upper(g.name) AS n, CASE WHEN upper(g.name) = upper(p.municipio) THEN -1 ELSE g.ord END AS rk
  FROM prim p JOIN gaz g ON g.uf = regexp_replace(p.uf, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
  WHERE coalesce(upper(p.municipio), '') <> '' AND upper(g.name) <> '' AND (upper(g.name) = upper(p.municipio) OR contains(upper(g.name), upper(p.municipio)) OR contains(upper(p.municipio), upper(g.name)))
),
best AS (SELECT cnpj, arg_min(n, rk) AS cidade FROM cand GROUP BY cnpj),
s AS (SELECT row_ord, cnpj, uf_preco, translate(regexp_replace(cnpj, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), './-', '') AS cnpj_limpo FROM sheet_rows)
SELECT s.row_ord, s.cnpj, s.cnpj_limpo,
       CASE WHEN length(s.cnpj_limpo) >= 8 THEN substr(s.cnpj_limpo, 1, 8) END AS cnpj_raiz,
       p.razao_social, p.municipio, p.uf, p.cnae,
       CASE WHEN p.cnpj IS NULL THEN 'ERRO' WHEN upper(p.situacao) = 'ATIVA' THEN 'ATIVO' ELSE 'INATIVO' END AS status,
       CASE WHEN p.cnpj IS NULL THEN NULL WHEN p.matriz_filial = 1 THEN 'MATRIZ' ELSE 'FILIAL' END AS matriz_filial,
       CASE WHEN coalesce(regexp_replace(p.uf, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN (SELECT sigla FROM uf_states), false) AND b.cidade IS NOT NULL THEN 'SIM' ELSE 'NAO' END AS Validacao_Municipio,
       regexp_replace(s.uf_preco, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS UF_Base,
       CASE WHEN regexp_replace(s.uf_preco, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND regexp_replace(s.uf_preco, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = p.uf THEN 'SIM' ELSE 'NAO' END AS Match_UF,
       CASE WHEN p.cnpj IS NULL THEN 'N/A' ELSE CASE WHEN len(p.cnaes_secundarios) = 0 THEN 'N/A' ELSE array_to_string(list_transform(p.cnaes_secundarios, lambda a: coalesce(a.codigo, '') || ' - ' || coalesce(a.descricao, '')), ' | ') END END AS cnaes_secundarios_txt
FROM s LEFT JOIN prim p ON p.cnpj = s.cnpj_limpo LEFT JOIN best b ON b.cnpj = p.cnpj
