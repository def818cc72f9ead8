-- Typed company record per ID from its latest usable fallback answer.
WITH latest AS (
  SELECT * FROM registry_responses
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
  QUALIFY row_number() OVER (PARTITION BY source, cnpj ORDER BY fetched_at DESC, response_id DESC) = 1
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
)
SELECT * FROM fb
