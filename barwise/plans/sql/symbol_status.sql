WITH
-- include: h = universe_head
,
-- include: f = window_features
,
-- include: d = drop_incomplete
,
-- include: s = scoring_row
, listed AS (SELECT DISTINCT symbol FROM h)
, nb AS (SELECT symbol, count(*) AS n_bars FROM f GROUP BY ALL)
, nt AS (SELECT symbol, count(*) AS n_trainable, count(DISTINCT label) AS n_classes FROM d GROUP BY ALL)
SELECT l.symbol, coalesce(n_bars, 0)::BIGINT AS n_bars, coalesce(n_trainable, 0)::BIGINT AS n_trainable,
  CASE WHEN coalesce(n_bars, 0) = 0 THEN 'no_data'
       WHEN coalesce(n_trainable, 0) < 2 OR s.symbol IS NULL THEN 'too_short'
       WHEN n_classes < 2 THEN 'single_class'
       ELSE 'ok' END AS status
FROM listed l LEFT JOIN nb USING (symbol) LEFT JOIN nt USING (symbol) LEFT JOIN s ON s.symbol = l.symbol
