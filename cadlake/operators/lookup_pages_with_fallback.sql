-- Each distinct legacy-cleaned sheet ID resolved from pages: labelled first, line pages second.
WITH lab AS (
  SELECT page_id, cnpj, fetched_at, nullif(regexp_replace(regexp_extract(t, '(?i)Razao Social:([^\n]*)', 1), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS razao_social, upper(nullif(regexp_replace(regexp_extract(t, '(?i)Municipio:([^\n]*)', 1), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')) AS municipio,
         nullif(regexp_replace(regexp_extract(t, '(?i)UF:([^\n]*)', 1), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS uf, nullif(regexp_replace(regexp_extract(t, '(?i)Logradouro:([^\n]*)', 1), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS logradouro, nullif(regexp_replace(regexp_extract(t, '(?i)Numero:([^\n]*)', 1), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS numero, nullif(regexp_replace(regexp_extract(t, '(?i)CEP:([^\n]*)', 1), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS cep,
         'receita_federal' AS fonte
  FROM (SELECT page_id, cnpj, fetched_at, replace(replace(replace(replace(replace(replace(
  regexp_replace(regexp_replace(regexp_replace(html, '(?is)<!--.*?-->', '', 'g'),
    '(?i)<br\s*/?>|</(tr|p|div|pre|li|h[1-6]|table)\s*>', chr(10), 'g'), '<[^>]*>', '', 'g'),
  '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS t FROM registry_pages
        WHERE source = 'receita_federal' AND http_status = 200 AND html IS NOT NULL)
  WHERE NOT (contains(lower(t), 'cnpj nao foi encontrado') OR contains(lower(t), 'nao localizado'))
), lin AS (
  SELECT page_id, cnpj, fetched_at,
         CASE WHEN contains(name_line, ':') THEN nullif(regexp_replace(split_part(name_line, ':', -1), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') END AS razao_social, CASE WHEN contains(city_line, ':') THEN nullif(regexp_replace(split_part(city_line, ':', -1), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') END AS municipio,
         nullif(regexp_extract(upper(state_line), '^UF[^A-Z]*([A-Z]{2})', 1), '') AS uf, 'sintegra' AS fonte
  FROM (
    SELECT page_id, cnpj, fetched_at,
           list_filter(ls, lambda x: contains(upper(x), 'RAZAO SOCIAL'))[-1] AS name_line,
           list_filter(ls, lambda x: NOT contains(upper(x), 'RAZAO SOCIAL') AND contains(upper(x), 'MUNICIPIO'))[-1] AS city_line,
           list_filter(ls, lambda x: NOT contains(upper(x), 'RAZAO SOCIAL') AND NOT contains(upper(x), 'MUNICIPIO') AND starts_with(upper(x), 'UF'))[-1] AS state_line
    FROM (SELECT page_id, cnpj, fetched_at, string_split(replace(replace(replace(replace(replace(replace(
  regexp_replace(regexp_replace(regexp_replace(html, '(?is)<!--.*?-->', '', 'g'),
    '(?i)<br\s*/?>|</(tr|p|div|pre|li|h[1-6]|table)\s*>', chr(10), 'g'), '<[^>]*>', '', 'g'),
  '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'), chr(10)) AS ls, replace(replace(replace(replace(replace(replace(
  regexp_replace(regexp_replace(regexp_replace(html, '(?is)<!--.*?-->', '', 'g'),
    '(?i)<br\s*/?>|</(tr|p|div|pre|li|h[1-6]|table)\s*>', chr(10), 'g'), '<[^>]*>', '', 'g'),
  '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS t FROM registry_pages
          WHERE source = 'sintegra' AND http_status = 200 AND html IS NOT NULL)
    WHERE NOT contains(lower(t), 'nao localizado')
  )
),
best AS (
  SELECT * FROM (
    SELECT cnpj, page_id, fetched_at, razao_social, municipio, uf, logradouro, numero, cep, fonte, 0 AS prio FROM lab WHERE razao_social IS NOT NULL
    UNION ALL
    SELECT cnpj, page_id, fetched_at, razao_social, municipio, uf, NULL, NULL, NULL, fonte, 1 FROM lin WHERE razao_social IS NOT NULL
  ) QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY prio, fetched_at DESC, page_id DESC) = 1
),
ids AS (
  SELECT DISTINCT translate(regexp_replace(cnpj, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), './-', '') AS cnpj_limpo FROM sheet_rows
)
SELECT i.cnpj_limpo,
       CASE WHEN length(i.cnpj_limpo) = 14 THEN substr(i.cnpj_limpo, 1, 2) || '.' || substr(i.cnpj_limpo, 3, 3) || '.' || substr(i.cnpj_limpo, 6, 3) || '/' || substr(i.cnpj_limpo, 9, 4) || '-' || substr(i.cnpj_limpo, 13, 2) ELSE i.cnpj_limpo END AS cnpj,
       coalesce(b.razao_social, 'N/A') AS razao_social, 'N/A' AS nome_fantasia, coalesce(b.municipio, 'N/A') AS cidade, coalesce(b.uf, 'N/A') AS uf,
       coalesce(b.logradouro, 'N/A') AS logradouro, coalesce(b.numero, 'N/A') AS numero, coalesce(b.cep, 'N/A') AS cep,
       CASE WHEN b.cnpj IS NOT NULL THEN 'encontrado' ELSE 'nao_encontrado' END AS status,
       coalesce(b.fonte, 'nenhuma') AS fonte
FROM ids i LEFT JOIN best b ON b.cnpj = i.cnpj_limpo
WHERE i.cnpj_limpo IS NOT NULL AND i.cnpj_limpo <> ''
