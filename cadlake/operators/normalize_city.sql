-- Official folded city name: exact match, else first in list order by two-way containment.
WITH gaz AS (
  SELECT uf, CAST(i - 1 AS INTEGER) AS ord, arr[i].nome AS name,
         upper(strip_accents(regexp_replace(coalesce(arr[i].nome, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS name_folded
  FROM (
    SELECT uf, from_json(body, '[{"nome":"VARCHAR"}]') AS arr
    FROM city_lists
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
  ), LATERAL (SELECT unnest(range(1, len(arr) + 1)) AS i)
),
s AS (
  SELECT row_ord, upper(regexp_replace(uf_preco, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS st,
         upper(strip_accents(regexp_replace(coalesce(municipio, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS c
  FROM sheet_rows
),
cand AS (
  SELECT s.row_ord, g.name_folded, CASE WHEN g.name_folded = s.c THEN -1 ELSE g.ord END AS rk
  FROM s JOIN gaz g ON g.uf = s.st
  WHERE s.c <> '' AND g.name_folded <> ''
    AND (g.name_folded = s.c OR contains(g.name_folded, s.c) OR contains(s.c, g.name_folded))
),
best AS (SELECT row_ord, arg_min(name_folded, rk) AS cidade FROM cand GROUP BY row_ord)
SELECT s.row_ord, b.cidade, b.cidade IS NOT NULL AS valida
FROM s LEFT JOIN best b USING (row_ord)
