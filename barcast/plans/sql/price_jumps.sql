-- Closes that differ from the one before by a factor of 1.4 or more, and the likely cause.
-- uses: stored_bars
WITH neighbours AS (
    SELECT symbol, trade_date, lag(close) OVER history AS previous_close, close,
           lead(close) OVER history AS next_close
    FROM stored_bars WHERE close > 0
    WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
), moves AS (
    SELECT *, greatest(close / previous_close, previous_close / close) AS factor,
           coalesce(factor >= 1.4 AND greatest(close / next_close, next_close / close) >= 1.4
                    AND greatest(previous_close / next_close, next_close / previous_close) < 1.4,
                    false) AS spike
    FROM neighbours
)
SELECT symbol, trade_date, previous_close, close, next_close,
       CASE WHEN spike THEN 'bad_tick' WHEN shares IS NULL THEN 'unexplained'
            WHEN close < previous_close THEN 'split' ELSE 'reverse_split' END AS kind,
       if(spike, NULL, shares) AS split_factor
FROM moves
LEFT JOIN unnest([1.5, 2, 3, 4, 5, 10, 20]::DOUBLE[]) usual(shares)
    ON abs(factor / shares - 1) <= 0.06
QUALIFY factor >= 1.4 AND NOT lag(spike) OVER (PARTITION BY symbol ORDER BY trade_date)
