WITH
-- include: bars
SELECT symbol, date, open, high, low, close, adjclose, volume FROM bars
