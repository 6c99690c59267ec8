-- Adjusted closes times the steps of all deliveries after the bar's own.
WITH
-- include: bars
, r AS (
  SELECT DISTINCT regexp_replace(regexp_extract(source_file, '[^/]*$'), '\.csv$', '') AS symbol,
         fetch_id, fetched_at, date, CASE WHEN isnan(adjclose) THEN NULL ELSE adjclose END AS price
  FROM price_feed
), d AS (
  SELECT symbol, fetch_id, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at, fetch_id) AS n
  FROM (SELECT DISTINCT symbol, fetch_id, fetched_at FROM r)
), x AS (
  SELECT symbol, n, date, price FROM r JOIN d USING (symbol, fetch_id)
), s AS (
  SELECT b.symbol, b.n, median(b.price / a.price) AS step
  FROM x a JOIN x b ON a.symbol = b.symbol AND a.date = b.date AND b.n = a.n + 1
  WHERE a.price > 0 AND b.price > 0 GROUP BY ALL
), f AS (
  SELECT symbol, fetch_id, coalesce(product(coalesce(step, 1)) OVER (
    PARTITION BY symbol ORDER BY n DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS factor
  FROM d LEFT JOIN s USING (symbol, n)
)
SELECT symbol, date, adjclose, factor, adjclose * factor AS adjusted_close
FROM bars JOIN f USING (symbol, fetch_id)
