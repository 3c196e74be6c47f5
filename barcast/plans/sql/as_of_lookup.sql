-- The market on the date of each stored forecast.
-- uses: stored_forecasts, complete_features, regime_momentum, average_true_range
SELECT symbol, trade_date, pred, row_no, c.close, momentum, atr, atr_pct
FROM stored_forecasts
JOIN complete_features c USING (symbol, trade_date)
JOIN regime_momentum USING (symbol, trade_date)
JOIN average_true_range USING (symbol, trade_date)
