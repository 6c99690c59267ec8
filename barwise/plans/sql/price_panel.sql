WITH
-- include: pb = panel_bars
, dates AS (SELECT DISTINCT date FROM pb), syms AS (SELECT DISTINCT symbol FROM pb)
SELECT d.date, s.symbol, pb.adjclose
FROM dates d CROSS JOIN syms s LEFT JOIN pb ON pb.date = d.date AND pb.symbol = s.symbol
