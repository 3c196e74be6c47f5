-- Each recorded long and short, followed through its next rebalance.
-- uses: recorded_rebalances, stored_bars
WITH opened AS (
    SELECT symbol, last_ts AS trade_date, position,
           CASE WHEN isfinite(stop) THEN stop END AS stop,
           CASE WHEN isfinite(take) THEN take END AS take,
           lead(last_ts) OVER (PARTITION BY symbol ORDER BY last_ts) AS end_date
    FROM recorded_rebalances
), days AS (
    SELECT o.*, b.trade_date AS day,
           CASE position WHEN 1 THEN low <= stop ELSE high >= stop END AS stopped,
           CASE position WHEN 1 THEN high >= take ELSE low <= take END AS taken,
           CASE WHEN stopped AND taken THEN 'both' WHEN stopped THEN 'stop'
                WHEN taken THEN 'take' END AS touched
    FROM opened o LEFT JOIN stored_bars b
        ON b.symbol = o.symbol AND b.trade_date > o.trade_date
       AND b.trade_date <= coalesce(end_date, DATE '9999-12-31')
    WHERE position <> 0
), followed AS (
    SELECT symbol, trade_date, position, stop, take, end_date, count(day) AS bars_held,
           coalesce(arg_min(touched, day), 'none') AS reached,
           min(day) FILTER (touched IS NOT NULL) AS reached_date
    FROM days GROUP BY ALL
)
SELECT f.*, CASE WHEN a.close > 0 AND z.close > 0 THEN position * ln(z.close / a.close) END
            AS held_return
FROM followed f
LEFT JOIN stored_bars a ON a.symbol = f.symbol AND a.trade_date = f.trade_date
LEFT JOIN stored_bars z ON z.symbol = f.symbol AND z.trade_date = f.end_date
