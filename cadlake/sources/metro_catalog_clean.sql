-- Distinct folded members of each metro catalog.
WITH k AS (
  SELECT entry_id, catalog, upper(regexp_replace(uf, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS uf,
         upper(strip_accents(regexp_replace(coalesce(city, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS city, region
  FROM metro_catalog
)
SELECT catalog, uf, city, region FROM k
QUALIFY row_number() OVER (PARTITION BY catalog, uf, city ORDER BY entry_id) = 1
