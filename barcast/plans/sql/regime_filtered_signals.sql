-- Directions after the regime filter and after its softened form.
-- uses: band_signals, regime_momentum, watchlist_settings
SELECT symbol, trade_date, close, pred, pct, momentum, raw_signal,
       CASE WHEN regime_filter AND raw_signal = 1 AND momentum <= 0 THEN 0
            WHEN regime_filter AND raw_signal = -1 AND momentum >= 0 THEN 0
            ELSE raw_signal END AS signal,
       ['SELL/SHORT', 'HOLD/FLAT', 'BUY/LONG'][signal + 2] AS signal_action,
       CASE WHEN regime_filter AND raw_signal = 1 AND momentum <= -0.05e0 THEN 0
            WHEN regime_filter AND raw_signal = -1 AND momentum >= 0.05e0 THEN 0
            ELSE raw_signal END AS soft_signal
FROM band_signals
JOIN regime_momentum USING (symbol, trade_date)
JOIN watchlist_settings USING (symbol)
