-- Training sets of the first four panel symbols in universe order.
WITH
-- include: pb = panel_bars
,
-- include: u = universe
,
-- include: rp = return_panel
,
-- include: bars
,
-- include: h = horizons input=bars
,
-- include: l = three_class input=h
, ranked AS (
  SELECT symbol, min(position) AS best FROM u WHERE symbol IN (SELECT symbol FROM pb) GROUP BY symbol
), targets AS (SELECT symbol FROM ranked ORDER BY best, symbol LIMIT 4)
, vec AS (SELECT date, list(ret ORDER BY symbol) AS features FROM rp GROUP BY date)
SELECT l.symbol AS target, l.date, vec.features, l.label
FROM l JOIN targets USING (symbol) JOIN vec USING (date)
WHERE l.trainable
