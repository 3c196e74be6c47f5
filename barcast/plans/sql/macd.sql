-- The difference of the two averages, and its own average.
-- uses: smoothed_series
SELECT symbol, trade_date, ema12 - ema26 AS macd, macd_signal,
       ema12 - ema26 - macd_signal AS macd_hist
FROM smoothed_series
