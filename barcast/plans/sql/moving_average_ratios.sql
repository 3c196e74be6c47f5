-- The close against full windows of closes.
-- uses: stored_bars
SELECT symbol, trade_date,
       CASE WHEN count(close) OVER (w ROWS 9 PRECEDING) = 10
            THEN close / nullif(avg(close) OVER (w ROWS 9 PRECEDING), 0) - 1 END AS ma10_ratio,
       CASE WHEN count(close) OVER (w ROWS 19 PRECEDING) = 20
            THEN close / nullif(avg(close) OVER (w ROWS 19 PRECEDING), 0) - 1 END AS ma20_ratio,
       CASE WHEN count(close) OVER (w ROWS 49 PRECEDING) = 50
            THEN close / nullif(avg(close) OVER (w ROWS 49 PRECEDING), 0) - 1 END AS ma50_ratio,
       CASE WHEN count(close) OVER (w ROWS 199 PRECEDING) = 200
            THEN close / nullif(avg(close) OVER (w ROWS 199 PRECEDING), 0) - 1 END AS ma200_ratio
FROM stored_bars
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
