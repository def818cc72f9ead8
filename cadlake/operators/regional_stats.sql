-- Row totals over the location-enriched sheet, with rows per metropolitan region.
WITH e AS (
  WITH gaz AS (
    SELECT uf, CAST(i - 1 AS INTEGER) AS ord, arr[i].nome AS name,
           upper(strip_accents(regexp_replace(coalesce(arr[i].nome, ''), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS name_folded
    FROM (
      SELECT uf, from_json(body, '[{"nome":"VARCHAR"}]') AS arr
      FROM city_lists
      WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    ), LATERAL (SELECT unnest(range(1, len(arr) + 1)) AS i)
  ), loc AS (
    SELECT DISTINCT upper(regexp_replace(uf, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS muf, upper(regexp_replace(city, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS mcity,
           first(region ORDER BY entry_id) OVER (PARTITION BY upper(regexp_replace(uf, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), upper(regexp_replace(city, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS region
    FROM metro_catalog WHERE catalog = 'loc'
  ),
  names AS (SELECT DISTINCT uf, upper(regexp_replace(name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS n FROM gaz),
  s AS (
    SELECT row_ord, upper(regexp_replace(uf_preco, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS st, upper(regexp_replace(municipio, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS c
    FROM sheet_rows
  )
  SELECT s.row_ord,
         EXISTS (SELECT 1 FROM names g WHERE g.uf = s.st AND g.n = s.c AND g.n <> '') AS valid,
         l.region IS NOT NULL AS metropolitan,
         l.region AS metropolitan_name
  FROM s LEFT JOIN loc l ON l.muf = s.st AND l.mcity = s.c AND l.mcity <> ''
),
per AS (SELECT metropolitan_name, count(*) AS n FROM e WHERE metropolitan AND metropolitan_name IS NOT NULL GROUP BY 1)
SELECT count(*) AS total_companies,
       count(*) FILTER (WHERE metropolitan) AS metropolitan_companies,
       count(*) FILTER (WHERE NOT metropolitan) AS non_metropolitan,
       count(*) FILTER (WHERE valid) AS validated_cities,
       count(*) FILTER (WHERE NOT valid) AS unvalidated_cities,
       (SELECT coalesce(map(list(metropolitan_name), list(n)), map()) FROM per) AS distribution_by_metropolitan
FROM e
