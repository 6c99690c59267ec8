WITH
-- include: p = price_panel
SELECT date, symbol, coalesce(adjclose, 0.0) AS adjclose FROM p
