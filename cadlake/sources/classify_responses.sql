-- Outcome and retry flag of every registry fetch.
WITH c AS (
  SELECT response_id, source, cnpj, http_status,
         CASE WHEN http_status IS NULL THEN 'error'
              WHEN http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN 'found'
              WHEN http_status = 200 THEN 'corrupt'
              WHEN http_status = 429 THEN 'rate_limited'
              WHEN http_status = 404 THEN 'not_found'
              ELSE 'http_error' END AS outcome
  FROM registry_responses
)
SELECT response_id, source, cnpj, outcome,
       coalesce(outcome IN ('error', 'corrupt', 'rate_limited') OR (outcome = 'http_error' AND http_status >= 500), false) AS retryable
FROM c
