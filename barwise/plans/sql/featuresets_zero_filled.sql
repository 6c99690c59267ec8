-- Zero-filled training sets: rows with an infinite horizon return dropped per target,
-- features are price changes from the previous kept row (x/0 -> 0, 0/0 and first row missing).
WITH
-- include: pb = panel_bars
,
-- include: u = universe
,
-- include: hz = horizon_returns_zero_filled
,
-- include: z = zero_fill
, ranked AS (
  SELECT symbol, min(position) AS best FROM u WHERE symbol IN (SELECT symbol FROM pb) GROUP BY symbol
), targets AS (SELECT symbol FROM ranked ORDER BY best, symbol LIMIT 4)
, kept AS (
  SELECT symbol AS target, date,
         CASE WHEN r1 > 0.02 THEN 'buy' WHEN r1 < -0.02 THEN 'sell' ELSE 'hold' END AS label
  FROM hz
  WHERE symbol IN (SELECT symbol FROM targets)
    AND NOT (isinf(r1) OR isinf(r2) OR isinf(r3) OR isinf(r4) OR isinf(r5) OR isinf(r6) OR isinf(r7))
), cells AS (
  SELECT k.target, k.date, k.label, z.symbol, z.adjclose AS p,
         lag(z.adjclose) OVER (PARTITION BY k.target, z.symbol ORDER BY k.date) AS prev
  FROM kept k JOIN z ON z.date = k.date
)
SELECT target, date,
       list(CASE WHEN prev IS NULL THEN NULL WHEN prev <> 0 THEN p / prev - 1 WHEN p = 0 THEN NULL ELSE 0.0 END
            ORDER BY symbol) AS features,
       label
FROM cells GROUP BY target, date, label
