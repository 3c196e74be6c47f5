-- Differences of the log close.
-- uses: stored_bars
SELECT symbol, trade_date,
       log_close - lag(log_close, 1) OVER w AS ret1,
       log_close - lag(log_close, 5) OVER w AS ret5,
       log_close - lag(log_close, 10) OVER w AS ret10
FROM (SELECT *, ln(if(close > 0, close, NULL)) AS log_close FROM stored_bars)
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
