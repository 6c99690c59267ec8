WITH
-- include: p = payloads
, r AS (
  SELECT payload_id, index_name, fetched_at,
         unnest(json_extract(body, '$.data[*]')) AS rec,
         unnest(generate_series(1, CAST(json_array_length(body, '$.data') AS BIGINT))) AS ordinal
  FROM p
)
SELECT payload_id, index_name, fetched_at, CAST(ordinal AS INTEGER) AS ordinal,
       json_extract_string(rec, '$.symbol') AS symbol,
       json_extract_string(rec, '$.meta.companyName') AS company_name,
       coalesce(json_extract_string(rec, '$.symbol') = index_name, false) AS is_index
FROM r
