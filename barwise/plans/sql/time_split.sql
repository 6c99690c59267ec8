WITH
-- include: d = drop_incomplete
SELECT symbol, date,
       row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= ceil(0.2 * count(*) OVER (PARTITION BY symbol)) AS is_test
FROM d
