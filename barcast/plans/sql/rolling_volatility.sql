-- Sample deviations of full windows of one-bar returns.
-- uses: log_returns
SELECT symbol, trade_date,
       if(count(ret1) OVER w10 = 10, stddev_samp(ret1) OVER w10, NULL) AS vol10,
       if(count(ret1) OVER w20 = 20, stddev_samp(ret1) OVER w20, NULL) AS vol20
FROM log_returns
WINDOW w10 AS (PARTITION BY symbol ORDER BY trade_date ROWS 9 PRECEDING),
       w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
