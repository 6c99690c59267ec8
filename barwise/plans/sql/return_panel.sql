-- Each panel cell's one-bar return of adjclose over the symbol's previous bar.
WITH
-- include: pb = panel_bars
, r AS (
  SELECT symbol, date,
         CASE WHEN lag(adjclose) OVER (PARTITION BY symbol ORDER BY date) <> 0
              THEN adjclose / lag(adjclose) OVER (PARTITION BY symbol ORDER BY date) - 1 END AS ret
  FROM pb
), dates AS (SELECT DISTINCT date FROM pb), syms AS (SELECT DISTINCT symbol FROM pb)
SELECT d.date, s.symbol, r.ret
FROM dates d CROSS JOIN syms s LEFT JOIN r ON r.date = d.date AND r.symbol = s.symbol
