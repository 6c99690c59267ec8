WITH
-- include: s = scoring_row
SELECT symbol, date AS closing_date, close, sma20, sma20_uptrend, abs(close - sma20) AS distance,
       coalesce(sma20_uptrend = 1 AND close > sma20 AND sma20 <> 0 AND abs(close - sma20) / sma20 <= 0.01, false) AS passes_screen
FROM s
