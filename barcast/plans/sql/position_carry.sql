-- The position in force on each bar.
-- uses: stored_bars, recorded_rebalances
SELECT b.symbol, b.trade_date, coalesce(r.position, 0) AS position, stop, take, last_ts
FROM stored_bars b
ASOF LEFT JOIN recorded_rebalances r ON r.symbol = b.symbol AND r.last_ts <= b.trade_date
