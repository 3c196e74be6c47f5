-- Numbered bars, with how often each was written.
-- uses: stored_bars
SELECT symbol, trade_date, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS bar_no,
       open, high, low, close, volume, versions
FROM stored_bars
JOIN (SELECT symbol, trade_date, count(*) AS versions FROM daily_bars GROUP BY ALL)
    USING (symbol, trade_date)
