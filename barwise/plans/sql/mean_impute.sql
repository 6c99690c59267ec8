WITH
-- include: fs = featuresets
, cells AS (
  SELECT target, date, label, unnest(features) AS x, unnest(generate_series(1, len(features))) AS i FROM fs
), means AS (SELECT target, i, avg(x) AS m FROM cells GROUP BY ALL)
, rebuilt AS (
  SELECT c.target, c.date, list(coalesce(c.x, m.m) ORDER BY c.i) FILTER (WHERE m.m IS NOT NULL) AS features
  FROM cells c JOIN means m ON c.target = m.target AND c.i = m.i GROUP BY ALL
)
SELECT fs.target, fs.date, coalesce(r.features, []::DOUBLE[]) AS features, fs.label
FROM fs LEFT JOIN rebuilt r ON fs.target = r.target AND fs.date = r.date
