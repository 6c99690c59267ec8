WITH
-- include: bars
,
-- include: feats = indicators input=bars order=DESC
SELECT symbol, date, close, sma20, sma50, sma20_uptrend, returns, rsi, future_returns, label FROM feats
