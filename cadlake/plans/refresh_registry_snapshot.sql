-- Snapshot after folding every answer in: the latest usable answer per source and ID.
WITH latest AS (
  SELECT * FROM registry_responses
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
  QUALIFY row_number() OVER (PARTITION BY source, cnpj ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT source, cnpj, response_id, fetched_at, body FROM latest
