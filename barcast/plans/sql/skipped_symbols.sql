-- The listed symbols that a run leaves out.
-- uses: watchlist_settings, price_history_load
WITH judged AS (
    SELECT symbol,
           high IS NOT NULL AND low IS NOT NULL AND open <> 0
           AND count(close) OVER (w ROWS 199 PRECEDING) = 200
           AND min(close) OVER (w ROWS 20 PRECEDING) > 0
           AND sum(close) OVER (w ROWS 49 PRECEDING) <> 0
           AND sum(close) OVER (w ROWS 199 PRECEDING) <> 0 AS complete
    FROM price_history_load
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), sizes AS (
    SELECT symbol, count(*) AS bar_count, count(*) FILTER (complete) AS complete_rows
    FROM judged GROUP BY symbol
)
SELECT symbol,
       CASE WHEN NOT valid THEN 'bad_settings' WHEN bar_count IS NULL THEN 'no_data'
            ELSE 'short_history' END AS reason,
       coalesce(bar_count, 0) AS bars
FROM watchlist_settings LEFT JOIN sizes USING (symbol)
WHERE NOT valid OR coalesce(complete_rows, 0) < 160
