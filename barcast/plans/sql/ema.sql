-- The two averages of the close.
-- uses: smoothed_series
SELECT symbol, trade_date, ema12, ema26 FROM smoothed_series
