-- The true range, its average, and that as a fraction of the close.
-- uses: smoothed_series
SELECT symbol, trade_date, true_range, atr, atr / nullif(close, 0) AS atr_pct FROM smoothed_series
