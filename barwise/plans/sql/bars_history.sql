-- Versions of every bar: spans of fetch times in which it was shown with the same values.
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
), shown AS (
  SELECT *, concat(coalesce(CAST(open AS VARCHAR), '-'), ' ', coalesce(CAST(high AS VARCHAR), '-'), ' ',
                   coalesce(CAST(low AS VARCHAR), '-'), ' ', coalesce(CAST(close AS VARCHAR), '-'), ' ',
                   coalesce(CAST(adjclose AS VARCHAR), '-'), ' ', coalesce(CAST(volume AS VARCHAR), '-')) AS bar
  FROM f
  QUALIFY row_number() OVER (PARTITION BY symbol, date, fetched_at ORDER BY fetch_id DESC) = 1
), changed AS (
  SELECT *, lag(bar) OVER (PARTITION BY symbol, date ORDER BY fetched_at) AS before FROM shown
)
SELECT symbol, date, CAST(row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at) AS INTEGER) AS version,
       fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY symbol, date ORDER BY fetched_at) AS valid_to,
       open, high, low, close, adjclose, volume
FROM changed
WHERE before IS NULL OR before <> bar
