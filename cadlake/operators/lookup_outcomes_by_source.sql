-- Fetch attempts and distinct IDs per source and outcome.
WITH c AS (
  SELECT source, cnpj,
         CASE WHEN http_status IS NULL THEN 'error'
              WHEN http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN 'found'
              WHEN http_status = 200 THEN 'corrupt'
              WHEN http_status = 429 THEN 'rate_limited'
              WHEN http_status = 404 THEN 'not_found'
              ELSE 'http_error' END AS outcome
  FROM registry_responses
)
SELECT source, outcome, count(*) AS attempts, count(DISTINCT cnpj) AS ids FROM c GROUP BY 1, 2
