WITH
-- include: r = return_panel
SELECT date, symbol, ret FROM r
