-- Relative strength from plain means of 14 moves.
-- uses: stored_bars
WITH moves AS (
    SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS change
    FROM stored_bars
), means AS (
    SELECT symbol, trade_date, count(change) OVER w AS known,
           sum(greatest(change, 0)) OVER w / 14 AS gain,
           sum(greatest(-change, 0)) OVER w / 14 AS loss
    FROM moves
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 13 PRECEDING)
)
SELECT symbol, trade_date, if(known = 14, 100 - 100 / (1 + gain / (loss + 1e-12)), NULL) AS rsi14
FROM means
