-- Where each stored history ends.
SELECT symbol, max(trade_date) AS last_date FROM daily_bars GROUP BY symbol
