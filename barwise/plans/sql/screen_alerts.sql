-- Every delivery screened on its own rows; an alert when the symbol's delivery before it did not pass.
WITH d AS (
  SELECT DISTINCT regexp_replace(regexp_extract(source_file, '[^/]*$'), '\.csv$', '') AS name, fetch_id, date, fetched_at,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adjclose) THEN NULL ELSE adjclose END AS adjclose,
         volume
  FROM price_feed
), own AS (
  -- The indicators are kept apart by delivery through a symbol of its own.
  SELECT name || '/' || CAST(fetch_id AS VARCHAR) AS symbol, date, open, high, low, close, adjclose, volume FROM d
),
-- include: f = indicators input=own order=asc
, t AS (
  SELECT name, fetch_id, max(fetched_at) AS fetched_at FROM d GROUP BY name, fetch_id
), last AS (
  SELECT * FROM f
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND adjclose IS NOT NULL
    AND volume IS NOT NULL AND sma20 IS NOT NULL AND sma50 IS NOT NULL AND returns IS NOT NULL AND rsi IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1
), s AS (
  SELECT name AS symbol, fetch_id, fetched_at, date AS closing_date, close,
         sma20_uptrend = 1 AND close > sma20 AND (close - sma20) / sma20 <= 0.01 AS passes_screen
  FROM last JOIN t ON last.symbol = t.name || '/' || CAST(t.fetch_id AS VARCHAR)
)
SELECT *, passes_screen AND NOT coalesce(lag(passes_screen) OVER (PARTITION BY symbol ORDER BY fetched_at, fetch_id), false) AS is_alert
FROM s
