-- Bars with 2025-07-04 < date <= 2025-12-31 (as_of 2025-12-31, 180 days back).
WITH
-- include: bars
SELECT symbol, date, open, high, low, close, adjclose, volume
FROM bars WHERE date > DATE '2025-07-04' AND date <= DATE '2025-12-31'
