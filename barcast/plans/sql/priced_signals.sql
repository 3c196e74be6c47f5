-- Signals with their calendar and levels.
-- uses: regime_filtered_signals, stop_take_levels, watchlist_settings
SELECT s.*, l.* EXCLUDE (symbol, trade_date, close),
       rebalance = 'D' OR isodow(trade_date) = 5 AS on_rebalance,
       'REBALANCE→' || ['SHORT', 'FLAT', 'LONG'][signal + 2] AS rebalance_action,
       CASE signal WHEN 1 THEN long_stop WHEN -1 THEN short_stop END AS suggested_stop,
       CASE signal WHEN 1 THEN long_take WHEN -1 THEN short_take END AS suggested_take,
       trade_date = max(trade_date) OVER (PARTITION BY symbol) AS is_newest
FROM regime_filtered_signals s
JOIN stop_take_levels l USING (symbol, trade_date)
JOIN watchlist_settings USING (symbol)
