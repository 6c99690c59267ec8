-- Pearson correlation per unordered pair over shared non-null {{time}} of {{input}}.
WITH syms AS (SELECT DISTINCT symbol FROM {{input}})
, pairs AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b FROM syms a JOIN syms b ON a.symbol < b.symbol)
, obs AS (
  SELECT x.symbol AS sa, y.symbol AS sb, x.adjclose AS xa, y.adjclose AS xb
  FROM {{input}} x JOIN {{input}} y ON x.{{time}} = y.{{time}} AND x.symbol < y.symbol
  WHERE x.adjclose IS NOT NULL AND y.adjclose IS NOT NULL
), st AS (
  SELECT sa, sb, count(*) AS n, corr(xb, xa) AS c, (min(xa) = max(xa) OR min(xb) = max(xb)) AS flat
  FROM obs GROUP BY ALL
)
SELECT symbol_a, symbol_b, coalesce(n, 0)::BIGINT AS n_obs,
       CASE WHEN n >= 2 AND NOT flat THEN greatest(-1.0, least(1.0, c)) END AS corr
FROM pairs LEFT JOIN st ON sa = symbol_a AND sb = symbol_b
