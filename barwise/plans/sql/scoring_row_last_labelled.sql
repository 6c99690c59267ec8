WITH
-- include: d = drop_incomplete
SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1
