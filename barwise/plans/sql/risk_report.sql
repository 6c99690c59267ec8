-- Volatility, beta and deepest fall with its recovery, from adjusted closes with four decimals.
WITH
-- include: h = adjusted_history
, b AS (
  SELECT symbol, date, round(adjusted_close, 4) AS price FROM h
), r AS (
  SELECT *, price / nullif(lag(price) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS ret,
         max(price) OVER (PARTITION BY symbol ORDER BY date) AS peak FROM b
), m AS (
  SELECT date, avg(ret) AS market FROM r GROUP BY date
), v AS (
  SELECT symbol, count(*) AS n, stddev_samp(ret) AS volatility, covar_samp(ret, market) / nullif(var_samp(market), 0) AS beta
  FROM r JOIN m USING (date) WHERE ret IS NOT NULL GROUP BY symbol
), low AS (
  SELECT symbol, date, peak, price / nullif(peak, 0) - 1 AS fall FROM r
  WHERE price IS NOT NULL AND peak <> 0
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY price / nullif(peak, 0) - 1, date) = 1
), top AS (
  SELECT low.symbol, max(r.date) AS peak_date FROM low JOIN r ON r.symbol = low.symbol AND r.date < low.date AND r.price = low.peak
  GROUP BY low.symbol
), back AS (
  SELECT low.symbol, min(r.date) AS recovery_date FROM low JOIN r ON r.symbol = low.symbol AND r.date > low.date AND r.price >= low.peak
  GROUP BY low.symbol
)
SELECT s.symbol, coalesce(n, 0) AS n_returns, volatility, beta, fall AS max_drawdown,
       CASE WHEN fall < 0 THEN peak_date END AS peak_date, CASE WHEN fall < 0 THEN low.date END AS trough_date,
       CASE WHEN fall < 0 THEN recovery_date END AS recovery_date
FROM (SELECT DISTINCT symbol FROM b) s
LEFT JOIN v ON v.symbol = s.symbol LEFT JOIN low ON low.symbol = s.symbol
LEFT JOIN top ON top.symbol = s.symbol LEFT JOIN back ON back.symbol = s.symbol
