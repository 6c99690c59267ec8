-- (later - base) / base over the next 1..7 rows of {{input}}'s adjclose, per symbol.
SELECT symbol, date,
  CASE WHEN adjclose <> 0 THEN (lead(adjclose, 1) OVER w - adjclose) / adjclose END AS r1,
  CASE WHEN adjclose <> 0 THEN (lead(adjclose, 2) OVER w - adjclose) / adjclose END AS r2,
  CASE WHEN adjclose <> 0 THEN (lead(adjclose, 3) OVER w - adjclose) / adjclose END AS r3,
  CASE WHEN adjclose <> 0 THEN (lead(adjclose, 4) OVER w - adjclose) / adjclose END AS r4,
  CASE WHEN adjclose <> 0 THEN (lead(adjclose, 5) OVER w - adjclose) / adjclose END AS r5,
  CASE WHEN adjclose <> 0 THEN (lead(adjclose, 6) OVER w - adjclose) / adjclose END AS r6,
  CASE WHEN adjclose <> 0 THEN (lead(adjclose, 7) OVER w - adjclose) / adjclose END AS r7
FROM {{input}}
WINDOW w AS (PARTITION BY symbol ORDER BY date)
