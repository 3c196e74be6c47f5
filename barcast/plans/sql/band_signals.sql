-- Directions by risk band.
-- uses: fallback_percentile, rolling_percentile, watchlist_settings
SELECT symbol, trade_date, f.pred, coalesce(r.pct, f.pct) AS pct, r.pct IS NULL AS used_fallback,
       risk_band,
       CASE WHEN coalesce(r.pct, f.pct) >= buy_cutoff THEN 1
            WHEN coalesce(r.pct, f.pct) <= sell_cutoff AND NOT long_only THEN -1
            ELSE 0 END AS raw_signal
FROM fallback_percentile f
JOIN rolling_percentile r USING (symbol, trade_date)
JOIN watchlist_settings USING (symbol)
WHERE valid
