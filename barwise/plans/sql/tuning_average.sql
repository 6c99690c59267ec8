SELECT symbol, date, {{days}} AS sma_days,
       CASE WHEN count(close) OVER w = {{days}} THEN round(avg(close) OVER w, 6) END AS average,
       lag(close, {{days}}) OVER (PARTITION BY symbol ORDER BY date) AS back
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN {{before}} PRECEDING AND CURRENT ROW)
