-- Every sheet row resolved against the primary record, else the fallback record, whole records only.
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
s AS (SELECT row_ord, regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS cnpj_limpo FROM sheet_rows),
rec AS (
  SELECT cnpj, 'brasilapi_v2' AS fonte, razao_social, nome_fantasia, municipio, uf, cnae, situacao, capital_social FROM prim
  UNION ALL
  SELECT cnpj, 'consulta_publica_v2', razao_social, nome_fantasia, municipio, uf, cnae, situacao, capital_social
  FROM fb WHERE cnpj NOT IN (SELECT cnpj FROM prim)
)
SELECT s.row_ord, s.cnpj_limpo,
       CASE WHEN length(s.cnpj_limpo) <> 14 THEN 'cnpj_invalido' WHEN r.cnpj IS NOT NULL THEN 'encontrado' ELSE 'nao_encontrado' END AS status_busca,
       CASE WHEN length(s.cnpj_limpo) <> 14 THEN 'validacao_v2' ELSE coalesce(r.fonte, 'nenhuma') END AS fonte,
       r.razao_social, r.nome_fantasia, r.municipio, r.uf, r.cnae, r.situacao, r.capital_social
FROM s LEFT JOIN rec r ON r.cnpj = s.cnpj_limpo AND length(s.cnpj_limpo) = 14
