-- The close within its two-deviation band.
-- uses: stored_bars
SELECT symbol, trade_date,
       CASE WHEN count(close) OVER w < 20 THEN NULL
            WHEN min(close) OVER w = max(close) OVER w THEN 0
            ELSE (close - avg(close) OVER w) / (2 * stddev_samp(close) OVER w + 1e-12) END AS bb_z
FROM stored_bars
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
