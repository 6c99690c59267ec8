WITH r AS (
  SELECT fetch_id, source_file, ticker,
         regexp_replace(regexp_extract(source_file, '[^/]*$'), '\.csv$', '') AS symbol
  FROM price_feed
), d AS (
  SELECT fetch_id, min(source_file) AS source_file, min(symbol) AS symbol,
         count(ticker) AS n,
         count(ticker) FILTER (WHERE ticker = symbol) AS n_exact,
         count(ticker) FILTER (WHERE upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) = symbol) AS n_norm
  FROM r GROUP BY fetch_id
)
SELECT fetch_id, source_file, symbol,
       CAST(try_strptime(regexp_extract(source_file, '(^|/)([0-9]{8})/[^/]*$', 2), '%Y%m%d') AS DATE) AS fetch_day,
       CASE WHEN n > 0 AND n_exact = n THEN 'match'
            WHEN n = 0 THEN 'missing'
            WHEN n_norm = n THEN 'normalized'
            ELSE 'other' END AS ticker_status
FROM d
