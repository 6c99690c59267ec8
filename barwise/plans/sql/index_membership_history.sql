-- Unbroken runs of an index's good payloads that list a symbol.
WITH
-- include: p = payloads
, good AS (
  SELECT *, row_number() OVER w AS n, lead(fetched_at) OVER w AS next_at
  FROM p WHERE status = 200 WINDOW w AS (PARTITION BY index_name ORDER BY fetched_at, payload_id)
), r AS (
  SELECT index_name, exchange_code, n, fetched_at, next_at,
         json_extract_string(unnest(json_extract(body, '$.data[*]')), '$.symbol') AS code
  FROM good
), listed AS (
  SELECT DISTINCT index_name, n, fetched_at, next_at, code || suffix AS symbol
  FROM r JOIN exchanges USING (exchange_code)
  WHERE code IS NOT NULL AND code <> '' AND code <> index_name
), runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY index_name, symbol ORDER BY n) AS run FROM listed
)
SELECT index_name, symbol,
       CAST(row_number() OVER (PARTITION BY index_name, symbol ORDER BY min(n)) AS INTEGER) AS spell,
       arg_min(fetched_at, n) AS first_seen, arg_max(fetched_at, n) AS last_seen,
       max_by(struct_pack(t := next_at), n).t AS left_at, count(*) AS n_payloads
FROM runs GROUP BY index_name, symbol, run
