WITH
-- include: p = positional_panel
SELECT t, symbol, adjclose FROM p
