-- Sessions (weekdays minus the exchange's holidays) between each symbol's first and last bar.
WITH
-- include: bars
, b AS (
  SELECT bars.symbol, bars.date, e.exchange_code, e.holidays
  FROM bars JOIN exchanges e ON suffix(bars.symbol, e.suffix)
), spans AS (
  SELECT symbol, exchange_code, min(date) AS first_date, max(date) AS last_date, count(*) AS n_bars,
         any_value(holidays) AS holidays
  FROM b GROUP BY symbol, exchange_code
), days AS (
  SELECT symbol, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS date, holidays FROM spans
), sessions AS (
  SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n
  FROM days WHERE dayofweek(date) NOT IN (0, 6) AND NOT list_contains(holidays, date)
), marked AS (
  SELECT s.symbol, s.date, s.n, b.symbol IS NULL AS missing
  FROM sessions s LEFT JOIN b ON b.symbol = s.symbol AND b.date = s.date
), runs AS (
  SELECT symbol, n - row_number() OVER (PARTITION BY symbol ORDER BY date) AS run
  FROM marked WHERE missing
), run_lengths AS (
  SELECT symbol, run, count(*) AS length FROM runs GROUP BY ALL
)
SELECT sp.symbol, sp.exchange_code, sp.first_date, sp.last_date,
  (SELECT count(*) FROM sessions s WHERE s.symbol = sp.symbol)::BIGINT AS n_sessions,
  sp.n_bars::BIGINT AS n_bars,
  coalesce((SELECT sum(length) FROM run_lengths r WHERE r.symbol = sp.symbol), 0)::BIGINT AS missing_sessions,
  coalesce((SELECT max(length) FROM run_lengths r WHERE r.symbol = sp.symbol), 0)::BIGINT AS longest_gap,
  (sp.n_bars - (SELECT count(*) FROM marked m WHERE m.symbol = sp.symbol AND NOT m.missing))::BIGINT AS off_session_bars
FROM spans sp
