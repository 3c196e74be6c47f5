-- The bars of the last eight years.
-- uses: stored_bars
SELECT * FROM stored_bars
WHERE trade_date >= (SELECT max(trade_date) - INTERVAL 96 MONTH FROM daily_bars)
