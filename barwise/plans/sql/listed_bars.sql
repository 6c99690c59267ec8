WITH
-- include: bars
,
-- include: u = universe
SELECT symbol, date, open, high, low, close, adjclose, volume FROM bars
WHERE symbol IN (SELECT symbol FROM u)
