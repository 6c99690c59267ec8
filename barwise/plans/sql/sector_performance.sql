-- Monthly returns of each index's industries, by the last good list before each month.
WITH
-- include: h = adjusted_history
,
-- include: p = payloads
, months AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
), lists AS (
  SELECT month, p.* FROM p JOIN months ON p.fetched_at < CAST(CAST(month AS VARCHAR) || ' 00:00:00+00' AS TIMESTAMPTZ)
  WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY index_name, month ORDER BY fetched_at DESC, payload_id DESC) = 1
), records AS (
  SELECT index_name, exchange_code, month, unnest(json_extract(body, '$.data[*]')) AS rec,
         unnest(generate_series(1, CAST(json_array_length(body, '$.data') AS BIGINT))) AS ordinal
  FROM lists
), members AS (
  SELECT index_name, month, json_extract_string(rec, '$.symbol') || suffix AS symbol,
         json_extract_string(rec, '$.meta.industry') AS industry
  FROM records JOIN exchanges USING (exchange_code)
  WHERE json_extract_string(rec, '$.symbol') <> '' AND json_extract_string(rec, '$.symbol') <> index_name
  QUALIFY row_number() OVER (PARTITION BY index_name, month, json_extract_string(rec, '$.symbol') ORDER BY ordinal) = 1
), last AS (
  SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(adjusted_close, date) AS price
  FROM h WHERE adjusted_close IS NOT NULL GROUP BY ALL
), returns AS (
  SELECT symbol, month, price / nullif(lag(price) OVER (PARTITION BY symbol ORDER BY month), 0) - 1 AS ret FROM last
), joined AS (
  SELECT members.*, ret FROM members LEFT JOIN returns ON returns.symbol = members.symbol AND returns.month = members.month
), whole AS (SELECT index_name, month, avg(ret) AS mean FROM joined GROUP BY ALL)
SELECT joined.index_name, joined.month, industry, count(*) AS n_members, count(ret) AS n_priced,
       avg(ret) AS mean_return, avg(ret) - any_value(mean) AS excess_return
FROM joined JOIN whole ON whole.index_name = joined.index_name AND whole.month = joined.month
GROUP BY joined.index_name, joined.month, industry
