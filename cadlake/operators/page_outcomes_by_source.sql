-- Page fetches and distinct IDs per page source and outcome.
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
kept AS (SELECT page_id FROM lab WHERE razao_social IS NOT NULL UNION ALL SELECT page_id FROM lin WHERE razao_social IS NOT NULL),
p AS (SELECT *, replace(replace(replace(replace(replace(replace(
  regexp_replace(regexp_replace(regexp_replace(html, '(?is)<!--.*?-->', '', 'g'),
    '(?i)<br\s*/?>|</(tr|p|div|pre|li|h[1-6]|table)\s*>', chr(10), 'g'), '<[^>]*>', '', 'g'),
  '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS t FROM registry_pages WHERE source IN ('receita_federal', 'sintegra')),
c AS (
  SELECT source, cnpj,
         CASE WHEN http_status IS NULL THEN 'error'
              WHEN http_status = 404 THEN 'not_found'
              WHEN http_status = 200 AND html IS NULL THEN 'no_name'
              WHEN http_status = 200 AND source = 'receita_federal'
                   AND (contains(lower(t), 'cnpj nao foi encontrado') OR contains(lower(t), 'nao localizado')) THEN 'not_found'
              WHEN http_status = 200 AND source = 'sintegra' AND contains(lower(t), 'nao localizado') THEN 'not_found'
              WHEN http_status = 200 AND page_id IN (SELECT page_id FROM kept) THEN 'found'
              WHEN http_status = 200 THEN 'no_name'
              ELSE 'http_error' END AS outcome
  FROM p
)
SELECT source, outcome, count(*) AS pages, count(DISTINCT cnpj) AS ids FROM c GROUP BY 1, 2
