WITH
-- include: bars
,
-- include: feats = indicators input=bars order=ASC
SELECT symbol, date, avg_gain, avg_loss FROM feats
