-- The averages on each symbol's last bar.
-- uses: ema, macd, average_true_range
SELECT symbol, trade_date, count(*) OVER (PARTITION BY symbol) AS bars,
       ema12, ema26, m.macd, macd_signal, atr
FROM ema
JOIN macd m USING (symbol, trade_date)
JOIN average_true_range USING (symbol, trade_date)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
