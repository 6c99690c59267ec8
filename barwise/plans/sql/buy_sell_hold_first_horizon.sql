WITH
-- include: bars
,
-- include: h = horizons input=bars
SELECT symbol, date, CASE WHEN r1 > 0.02 THEN 'buy' WHEN r1 < -0.02 THEN 'sell' ELSE 'hold' END AS label FROM h
