-- Declared city spellings without an official city, per declared state and folded spelling.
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
  SELECT row_ord, municipio, upper(regexp_replace(uf_preco, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS st,
         upper(strip_accents(regexp_replace(coalesce(municipio, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS c
  FROM sheet_rows
),
cand AS (
  SELECT DISTINCT s.row_ord
  FROM s JOIN gaz g ON g.uf = s.st
  WHERE s.c <> '' AND g.name_folded <> ''
    AND (g.name_folded = s.c OR contains(g.name_folded, s.c) OR contains(s.c, g.name_folded))
)
SELECT coalesce(st, '') AS uf, c AS municipio_fold, count(*) AS n_rows,
       first(municipio ORDER BY row_ord) AS first_spelling,
       coalesce(st, '') IN (SELECT uf FROM gaz) AS state_known
FROM s WHERE row_ord NOT IN (SELECT row_ord FROM cand)
GROUP BY 1, 2
