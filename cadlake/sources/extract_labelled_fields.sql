-- Fields of labelled registry pages; not-found pages and pages without a legal name are dropped.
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
)
SELECT page_id, cnpj, razao_social, municipio, uf, logradouro, numero, cep, fonte FROM lab WHERE razao_social IS NOT NULL
