-- Payloads whose body is a JSON object with a data array.
SELECT payload_id, index_name, exchange_code, fetched_at, status, body
FROM index_payloads
WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.data') = 'ARRAY'
