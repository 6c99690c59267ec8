WITH
-- include: r = resample_ohlc
SELECT symbol, bucket_start, CAST(row_number() OVER (PARTITION BY symbol ORDER BY bucket_start) AS INTEGER) AS rank,
       open, high, low, close, volume
FROM r QUALIFY rank <= 5
