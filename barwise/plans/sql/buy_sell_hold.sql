WITH
-- include: bars
,
-- include: h = horizons input=bars
,
-- include: l = three_class input=h
SELECT symbol, date, label, trainable FROM l
