-- 10-day buckets from each symbol's first bar; empty buckets included.
WITH
-- include: bars
, b AS (
  SELECT symbol, date, adjclose AS p, volume, min(date) OVER (PARTITION BY symbol) AS origin FROM bars
), k AS (
  SELECT *, CAST(floor((date - origin) / 10) AS INTEGER) AS k FROM b
), agg AS (
  SELECT symbol, origin, k,
         arg_min(p, date) FILTER (WHERE p IS NOT NULL) AS open, max(p) AS high, min(p) AS low,
         arg_max(p, date) FILTER (WHERE p IS NOT NULL) AS close, sum(volume) AS volume
  FROM k GROUP BY ALL
), span AS (
  SELECT symbol, origin, max(k) AS kmax FROM agg GROUP BY ALL
), allk AS (
  SELECT symbol, origin, CAST(unnest(range(0, kmax + 1)) AS INTEGER) AS k FROM span
)
SELECT a.symbol, CAST(a.origin + a.k * 10 AS DATE) AS bucket_start, g.open, g.high, g.low, g.close,
       coalesce(g.volume, 0)::BIGINT AS volume
FROM allk a LEFT JOIN agg g ON a.symbol = g.symbol AND a.k = g.k
