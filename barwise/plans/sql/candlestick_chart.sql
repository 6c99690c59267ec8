WITH
-- include: r = resample_ohlc
SELECT symbol, CAST(bucket_start - DATE '1970-01-01' AS DOUBLE) AS date_number,
       open, high, low, close, volume, close >= open AS rising
FROM r
