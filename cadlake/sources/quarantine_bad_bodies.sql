-- Answers with status 200 whose body is missing or not a JSON object.
SELECT response_id, source, cnpj, fetched_at, CAST(length(body) AS INTEGER) AS body_length
FROM registry_responses
WHERE http_status = 200 AND NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
