-- The bars table: per (symbol, date) the row of the latest delivery.
WITH f AS (
  SELECT regexp_replace(regexp_extract(source_file, '[^/]*$'), '\.csv$', '') AS symbol,
         date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adjclose) THEN NULL ELSE adjclose END AS adjclose,
         volume, fetch_id, fetched_at
  FROM price_feed
)
SELECT symbol, date, open, high, low, close, adjclose, volume, fetch_id, fetched_at
FROM f
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, fetch_id DESC) = 1
