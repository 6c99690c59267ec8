-- Signals of every setting of the price screen by year, and what they returned.
WITH
-- include: bars
,
-- include: s10 = tuning_average days=10 before=9
,
-- include: s20 = tuning_average days=20 before=19
,
-- include: s50 = tuning_average days=50 before=49
,
-- include: s100 = tuning_average days=100 before=99
,
-- include: s200 = tuning_average days=200 before=199
, averages AS (
  SELECT * FROM s10 UNION ALL SELECT * FROM s20 UNION ALL SELECT * FROM s50
  UNION ALL SELECT * FROM s100 UNION ALL SELECT * FROM s200
), returns AS (
  SELECT symbol, date, close, 1 AS hold_days, lead(close, 1) OVER (PARTITION BY symbol ORDER BY date) / nullif(close, 0) - 1 AS ret FROM bars
  UNION ALL
  SELECT symbol, date, close, 5, lead(close, 5) OVER (PARTITION BY symbol ORDER BY date) / nullif(close, 0) - 1 FROM bars
  UNION ALL
  SELECT symbol, date, close, 20, lead(close, 20) OVER (PARTITION BY symbol ORDER BY date) / nullif(close, 0) - 1 FROM bars
), cells AS (
  SELECT CAST(year(date) AS INTEGER) AS year, sma_days, hold_days, ret,
         CASE WHEN close > average AND close > back THEN round((close - average) / nullif(average, 0), 6) END AS gap
  FROM returns JOIN averages USING (symbol, date)
), limits AS (SELECT unnest([0.005, 0.01, 0.02, 0.05]) AS max_distance)
SELECT year, sma_days, CAST(max_distance AS DOUBLE) AS max_distance, hold_days,
       count(CASE WHEN gap <= max_distance THEN ret END) AS n_signals,
       avg(CASE WHEN gap <= max_distance THEN ret END) AS mean_return,
       avg(CASE WHEN gap <= max_distance AND ret IS NOT NULL THEN CASE WHEN ret > 0.02 THEN 1.0 ELSE 0.0 END END) AS hit_rate,
       avg(ret) AS all_bars_return
FROM cells CROSS JOIN limits GROUP BY year, sma_days, max_distance, hold_days
