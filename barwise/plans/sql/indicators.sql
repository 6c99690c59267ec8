-- Indicators and labels over {{input}} with each symbol's rows in date {{order}} order.
WITH s1 AS (
  SELECT symbol, date, open, high, low, close, adjclose, volume,
    count(close) OVER (PARTITION BY symbol ORDER BY date {{order}} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS c20,
    avg(close) OVER (PARTITION BY symbol ORDER BY date {{order}} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS a20,
    count(close) OVER (PARTITION BY symbol ORDER BY date {{order}} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS c50,
    avg(close) OVER (PARTITION BY symbol ORDER BY date {{order}} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS a50,
    count(close) OVER (PARTITION BY symbol ORDER BY date {{order}} ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS c21,
    lag(close, 20) OVER (PARTITION BY symbol ORDER BY date {{order}}) AS close_20,
    lag(close) OVER (PARTITION BY symbol ORDER BY date {{order}}) AS prev_close,
    lead(close, 5) OVER (PARTITION BY symbol ORDER BY date {{order}}) AS close_5,
    row_number() OVER (PARTITION BY symbol ORDER BY date {{order}}) AS rn
  FROM {{input}}
), s2 AS (
  SELECT *, close - prev_close AS delta FROM s1
), s3 AS (
  SELECT *,
    avg(CASE WHEN delta > 0 THEN delta ELSE 0 END) OVER (PARTITION BY symbol ORDER BY date {{order}} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g14,
    avg(CASE WHEN delta < 0 THEN -delta ELSE 0 END) OVER (PARTITION BY symbol ORDER BY date {{order}} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l14
  FROM s2
), s4 AS (
  SELECT symbol, date, open, high, low, close, adjclose, volume, delta,
    CASE WHEN c20 = 20 THEN a20 END AS sma20,
    CASE WHEN c50 = 50 THEN a50 END AS sma50,
    CASE WHEN c21 = 21 AND close > close_20 THEN 1 ELSE 0 END AS sma20_uptrend,
    CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS returns,
    CASE WHEN rn >= 14 THEN g14 END AS avg_gain,
    CASE WHEN rn >= 14 THEN l14 END AS avg_loss,
    CASE WHEN rn >= 14 AND g14 + l14 <> 0 THEN 100 * g14 / (g14 + l14) END AS rsi,
    CASE WHEN close <> 0 THEN close_5 / close - 1 END AS future_returns
  FROM s3
)
SELECT *, CASE WHEN future_returns > 0.02 THEN 1 ELSE 0 END AS label,
       future_returns IS NOT NULL AS trainable
FROM s4
