-- Indicators and labels over the screen's window (2025-07-05 .. 2025-12-31).
WITH
-- include: w = date_range
,
-- include: f = indicators input=w order=ASC
SELECT * FROM f
