WITH
-- include: p = positional_panel
,
-- include: c = pair_correlations input=p time=t
SELECT * FROM c
