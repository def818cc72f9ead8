-- Rows, item lines and distinct valid companies per v2 metro region of the declared place.
WITH met AS (
  SELECT catalog, upper(regexp_replace(uf, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS uf,
         upper(strip_accents(regexp_replace(coalesce(city, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS city, region
  FROM metro_catalog
),
s AS (
  SELECT row_ord, item, regexp_replace(coalesce(cnpj, ''), '[^0-9]', '', 'g') AS d,
         upper(regexp_replace(uf_preco, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS st,
         upper(strip_accents(regexp_replace(coalesce(municipio, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS c
  FROM sheet_rows
),
tagged AS (
  SELECT s.row_ord, any_value(s.item) AS item, any_value(s.d) AS d, min(m.region) AS regiao
  FROM s JOIN met m ON m.catalog = 'v2' AND m.uf = s.st
  WHERE s.c <> '' AND m.city <> '' AND (m.city = s.c OR contains(m.city, s.c) OR contains(s.c, m.city))
  GROUP BY s.row_ord
)
SELECT regiao, count(*) AS n_rows, count(item) AS items,
       count(DISTINCT CASE WHEN length(d) = 14 THEN d END) AS companies
FROM tagged GROUP BY regiao
