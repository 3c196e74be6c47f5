-- The direction that each symbol's current trend permits.
-- uses: regime_momentum, stop_take_levels
SELECT symbol, trade_date, m.close, momentum, regime, atr_pct,
       CASE regime WHEN 'up' THEN 'long' WHEN 'down' THEN 'short' WHEN 'flat' THEN 'none'
            ELSE 'both' END AS permitted,
       CASE regime WHEN 'up' THEN long_stop WHEN 'down' THEN short_stop END AS stop,
       CASE regime WHEN 'up' THEN long_take WHEN 'down' THEN short_take END AS take
FROM regime_momentum m JOIN stop_take_levels USING (symbol, trade_date)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
