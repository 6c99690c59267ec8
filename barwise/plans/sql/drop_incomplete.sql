WITH
-- include: f = window_features
SELECT symbol, date, close, sma20, sma50, sma20_uptrend, returns, rsi, future_returns, label
FROM f
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND adjclose IS NOT NULL AND volume IS NOT NULL AND sma20 IS NOT NULL AND sma50 IS NOT NULL
  AND returns IS NOT NULL AND rsi IS NOT NULL AND future_returns IS NOT NULL
