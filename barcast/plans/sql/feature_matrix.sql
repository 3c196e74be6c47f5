-- All features side by side.
-- uses: log_returns, rolling_volatility, moving_average_ratios, rsi, macd
-- uses: bollinger_z, volume_z, intraday_ratios
SELECT * FROM log_returns
JOIN rolling_volatility USING (symbol, trade_date)
JOIN moving_average_ratios USING (symbol, trade_date)
JOIN rsi USING (symbol, trade_date)
JOIN macd USING (symbol, trade_date)
JOIN bollinger_z USING (symbol, trade_date)
JOIN volume_z USING (symbol, trade_date)
JOIN intraday_ratios USING (symbol, trade_date)
