-- Region of a v2 metro member of the declared state that equals, contains or is contained in the folded city.
WITH met AS (
  SELECT entry_id, catalog, upper(regexp_replace(uf, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS uf,
         upper(strip_accents(regexp_replace(coalesce(city, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS city, region
  FROM metro_catalog
),
s AS (
  SELECT row_ord, upper(regexp_replace(uf_preco, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS st,
         upper(strip_accents(regexp_replace(coalesce(municipio, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS c
  FROM sheet_rows
),
hit AS (
  SELECT s.row_ord, min(m.region) AS regiao
  FROM s JOIN met m ON m.catalog = 'v2' AND m.uf = s.st
  WHERE s.c <> '' AND m.city <> '' AND (m.city = s.c OR contains(m.city, s.c) OR contains(s.c, m.city))
  GROUP BY s.row_ord
)
SELECT s.row_ord, h.regiao FROM s LEFT JOIN hit h USING (row_ord)
