WITH
-- include: pb = panel_bars
SELECT count(DISTINCT symbol)::BIGINT AS n_symbols FROM pb
