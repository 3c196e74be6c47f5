-- Each listed symbol's rules with the defaults filled in.
WITH filled AS (
    SELECT symbol, coalesce(risk_band, 'moderate') AS risk_band,
           coalesce(rebalance, 'W-FRI') AS rebalance, coalesce(long_only, false) AS long_only,
           coalesce(regime_filter, true) AS regime_filter
    FROM watchlist
)
SELECT filled.*, buy_cutoff, sell_cutoff,
       buy_cutoff IS NOT NULL AND rebalance IN ('W-FRI', 'D') AS valid
FROM filled LEFT JOIN risk_bands USING (risk_band)
