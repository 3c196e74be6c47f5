-- The rule that settled each symbol's newest signal.
-- uses: priced_signals, rolling_percentile, watchlist_settings
SELECT symbol, trade_date, signal_action,
       CASE WHEN s.pct >= buy_cutoff
            THEN if(regime_filter AND momentum <= 0, 'long_blocked_by_trend', 'reached_buy_cutoff')
            WHEN s.pct > sell_cutoff THEN 'between_cutoffs'
            WHEN long_only THEN 'short_blocked_by_long_only'
            WHEN regime_filter AND momentum >= 0 THEN 'short_blocked_by_trend'
            ELSE 'reached_sell_cutoff' END AS reason,
       exp(s.pred) - 1 AS simple_return, s.pct, history_n, buy_cutoff, sell_cutoff, momentum
FROM priced_signals s
JOIN rolling_percentile USING (symbol, trade_date)
JOIN watchlist_settings USING (symbol)
WHERE is_newest
