-- The volume against the last 20.
-- uses: stored_bars
SELECT symbol, trade_date,
       CASE WHEN count(*) OVER w < 20 THEN NULL
            WHEN min(traded) OVER w = max(traded) OVER w THEN 0
            ELSE (traded - avg(traded) OVER w) / (stddev_samp(traded) OVER w + 1e-12) END AS vol_z
FROM (SELECT *, coalesce(volume, 0) AS traded FROM stored_bars)
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
