-- Legal name, city and state of line registry pages; the last line of each kind wins.
WITH lin AS (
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
)
SELECT page_id, cnpj, razao_social, municipio, uf, fonte FROM lin WHERE razao_social IS NOT NULL
