WITH
-- include: bars
,
-- include: u = universe
, b AS (SELECT DISTINCT symbol FROM bars), l AS (SELECT DISTINCT symbol FROM u)
SELECT symbol, 'no_bars' AS reason FROM l WHERE symbol NOT IN (SELECT symbol FROM b)
UNION ALL
SELECT symbol, 'not_listed' AS reason FROM b WHERE symbol NOT IN (SELECT symbol FROM l)
