-- Declared city, upper-cased and trimmed, is an official name of the declared state.
WITH gaz AS (
  SELECT uf, CAST(i - 1 AS INTEGER) AS ord, arr[i].nome AS name,
         upper(strip_accents(regexp_replace(coalesce(arr[i].nome, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS name_folded
  FROM (
    SELECT uf, from_json(body, '[{"nome":"VARCHAR"}]') AS arr
    FROM city_lists
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
  ), LATERAL (SELECT unnest(range(1, len(arr) + 1)) AS i)
),
names AS (SELECT DISTINCT uf, upper(regexp_replace(name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS n FROM gaz)
SELECT s.row_ord,
       EXISTS (SELECT 1 FROM names g
               WHERE g.uf = upper(regexp_replace(s.uf_preco, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
                 AND g.n = upper(regexp_replace(s.municipio, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
                 AND g.n <> '') AS valida
FROM sheet_rows s
