WITH
-- include: pb = panel_bars
, n AS (SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY date) - 1)::BIGINT AS t, adjclose FROM pb)
, ts AS (SELECT unnest(range(0, (SELECT max(t) FROM n) + 1))::BIGINT AS t), syms AS (SELECT DISTINCT symbol FROM pb)
SELECT ts.t, s.symbol, n.adjclose
FROM ts CROSS JOIN syms s LEFT JOIN n ON n.t = ts.t AND n.symbol = s.symbol
