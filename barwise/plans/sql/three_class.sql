-- First horizon beyond +/-2% decides; all seven known makes the row trainable.
SELECT symbol, date,
  CASE WHEN r1 > 0.02 THEN 'buy' WHEN r1 < -0.02 THEN 'sell'
       WHEN r2 > 0.02 THEN 'buy' WHEN r2 < -0.02 THEN 'sell'
       WHEN r3 > 0.02 THEN 'buy' WHEN r3 < -0.02 THEN 'sell'
       WHEN r4 > 0.02 THEN 'buy' WHEN r4 < -0.02 THEN 'sell'
       WHEN r5 > 0.02 THEN 'buy' WHEN r5 < -0.02 THEN 'sell'
       WHEN r6 > 0.02 THEN 'buy' WHEN r6 < -0.02 THEN 'sell'
       WHEN r7 > 0.02 THEN 'buy' WHEN r7 < -0.02 THEN 'sell'
       ELSE 'hold' END AS label,
  (r1 IS NOT NULL AND r2 IS NOT NULL AND r3 IS NOT NULL AND r4 IS NOT NULL
   AND r5 IS NOT NULL AND r6 IS NOT NULL AND r7 IS NOT NULL) AS trainable
FROM {{input}}
