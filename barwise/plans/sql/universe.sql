-- Each index's latest good list: index record, empty symbols and repeats dropped.
WITH
-- include: p = payloads
, latest AS (
  SELECT * FROM p WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY index_name ORDER BY fetched_at DESC, payload_id DESC) = 1
), r AS (
  SELECT index_name, exchange_code,
         json_extract_string(unnest(json_extract(body, '$.data[*]')), '$.symbol') AS code,
         unnest(generate_series(1, CAST(json_array_length(body, '$.data') AS BIGINT))) AS ordinal
  FROM latest
), kept AS (
  SELECT index_name, exchange_code, code, min(ordinal) AS first_ordinal
  FROM r WHERE code IS NOT NULL AND code <> '' AND code <> index_name GROUP BY ALL
)
SELECT index_name, CAST(row_number() OVER (PARTITION BY index_name ORDER BY first_ordinal) AS INTEGER) AS position,
       code || suffix AS symbol
FROM kept JOIN exchanges USING (exchange_code)
