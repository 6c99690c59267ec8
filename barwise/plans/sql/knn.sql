-- 5 nearest training rows by Euclidean distance, latest quarter of rows as test.
WITH
-- include: mi = mean_impute
, s AS (
  SELECT *, row_number() OVER (PARTITION BY target ORDER BY date DESC)
            <= ceil(0.25 * count(*) OVER (PARTITION BY target)) AS is_test
  FROM mi
), te AS (SELECT * FROM s WHERE is_test), tr AS (SELECT * FROM s WHERE NOT is_test)
, d AS (
  SELECT te.target, te.date, te.label, tr.label AS nl, tr.date AS nd,
         sqrt(list_sum(list_transform(list_zip(te.features, tr.features), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS dist
  FROM te JOIN tr ON te.target = tr.target
), nn AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY target, date ORDER BY dist, nd) <= 5
), votes AS (SELECT target, date, label, nl, count(*) AS v FROM nn GROUP BY ALL)
SELECT target, date, label, nl AS prediction FROM votes
QUALIFY row_number() OVER (PARTITION BY target, date ORDER BY v DESC, nl) = 1
