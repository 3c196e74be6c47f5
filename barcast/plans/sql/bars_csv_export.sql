-- What each symbol's exported price file must hold.
-- uses: stored_bars
SELECT symbol, 'Date,Open,High,Low,Close,Volume' AS header, count(*) AS bars,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       last(close ORDER BY trade_date) AS last_close,
       5 * count(*) - count(open) - count(high) - count(low) - count(close) - count(volume)
           AS empty_cells
FROM stored_bars
GROUP BY symbol
