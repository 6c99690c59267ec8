WITH
-- include: bars
,
-- include: feats = indicators input=bars order=ASC
SELECT symbol, date, close, sma20, sma50, sma20_uptrend, returns, rsi FROM feats
