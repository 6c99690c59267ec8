WITH
-- include: bars
,
-- include: h = horizons input=bars
SELECT symbol, date, r1, r2, r3, r4, r5, r6, r7 FROM h
