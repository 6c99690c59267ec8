WITH
-- include: bars
, raw AS (
  SELECT regexp_replace(regexp_extract(source_file, '[^/]*$'), '\.csv$', '') AS symbol, * FROM price_feed
), distinct_rows AS (
  SELECT symbol, date, fetch_id, fetched_at, landed_at, source_file, ticker,
         open, high, low, close, adjclose, volume, count(*) AS copies
  FROM raw GROUP BY ALL
), per_date AS (
  SELECT symbol, date, sum(copies) AS raw_rows, count(*) AS distinct_rows FROM distinct_rows GROUP BY ALL
), tuples AS (
  SELECT symbol, date, count(*) AS n_tuples
  FROM (SELECT DISTINCT symbol, date, open, high, low, close, adjclose, volume FROM raw) GROUP BY ALL
), per_symbol AS (
  SELECT p.symbol, sum(raw_rows) AS raw_rows, sum(raw_rows) - sum(distinct_rows) AS duplicate_rows,
         count(*) AS bar_dates, count(*) FILTER (WHERE n_tuples >= 2) AS revised_dates,
         min(p.date) AS first_date, max(p.date) AS last_date
  FROM per_date p JOIN tuples t USING (symbol, date) GROUP BY p.symbol
), fetches AS (
  SELECT symbol, fetch_id, bool_and(coalesce(ticker = symbol, false)) AS ok FROM raw GROUP BY ALL
), per_fetch AS (
  SELECT symbol, count(*) AS deliveries, count(*) FILTER (WHERE NOT ok) AS ticker_mismatch FROM fetches GROUP BY ALL
), missing AS (
  SELECT symbol, count(*) FILTER (WHERE close IS NULL) AS missing_close FROM bars GROUP BY ALL
)
SELECT s.symbol, raw_rows::BIGINT AS raw_rows, duplicate_rows::BIGINT AS duplicate_rows,
       deliveries::BIGINT AS deliveries, bar_dates::BIGINT AS bar_dates, revised_dates::BIGINT AS revised_dates,
       coalesce(missing_close, 0)::BIGINT AS missing_close, first_date, last_date,
       ticker_mismatch::BIGINT AS ticker_mismatch
FROM per_symbol s JOIN per_fetch USING (symbol) LEFT JOIN missing USING (symbol)
