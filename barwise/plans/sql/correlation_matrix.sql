WITH
-- include: p = price_panel
,
-- include: c = pair_correlations input=p time=date
SELECT * FROM c
