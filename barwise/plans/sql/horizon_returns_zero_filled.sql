WITH
-- include: z = zero_fill
, l AS (
  SELECT date, symbol, adjclose AS p,
    lead(adjclose, 1) OVER w AS n1, lead(adjclose, 2) OVER w AS n2, lead(adjclose, 3) OVER w AS n3,
    lead(adjclose, 4) OVER w AS n4, lead(adjclose, 5) OVER w AS n5, lead(adjclose, 6) OVER w AS n6,
    lead(adjclose, 7) OVER w AS n7
  FROM z WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT date, symbol,
  CASE WHEN n1 IS NULL THEN 0 WHEN p <> 0 THEN (n1 - p) / p WHEN n1 > p THEN 'Infinity'::DOUBLE WHEN n1 < p THEN '-Infinity'::DOUBLE ELSE 0 END AS r1,
  CASE WHEN n2 IS NULL THEN 0 WHEN p <> 0 THEN (n2 - p) / p WHEN n2 > p THEN 'Infinity'::DOUBLE WHEN n2 < p THEN '-Infinity'::DOUBLE ELSE 0 END AS r2,
  CASE WHEN n3 IS NULL THEN 0 WHEN p <> 0 THEN (n3 - p) / p WHEN n3 > p THEN 'Infinity'::DOUBLE WHEN n3 < p THEN '-Infinity'::DOUBLE ELSE 0 END AS r3,
  CASE WHEN n4 IS NULL THEN 0 WHEN p <> 0 THEN (n4 - p) / p WHEN n4 > p THEN 'Infinity'::DOUBLE WHEN n4 < p THEN '-Infinity'::DOUBLE ELSE 0 END AS r4,
  CASE WHEN n5 IS NULL THEN 0 WHEN p <> 0 THEN (n5 - p) / p WHEN n5 > p THEN 'Infinity'::DOUBLE WHEN n5 < p THEN '-Infinity'::DOUBLE ELSE 0 END AS r5,
  CASE WHEN n6 IS NULL THEN 0 WHEN p <> 0 THEN (n6 - p) / p WHEN n6 > p THEN 'Infinity'::DOUBLE WHEN n6 < p THEN '-Infinity'::DOUBLE ELSE 0 END AS r6,
  CASE WHEN n7 IS NULL THEN 0 WHEN p <> 0 THEN (n7 - p) / p WHEN n7 > p THEN 'Infinity'::DOUBLE WHEN n7 < p THEN '-Infinity'::DOUBLE ELSE 0 END AS r7
FROM l
