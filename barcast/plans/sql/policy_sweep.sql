-- Rebalance outcomes under every band and both switches.
-- uses: priced_signals
WITH policies AS (
    SELECT *, unnest([false, false, true, true]) AS long_only,
           unnest([false, true, false, true]) AS regime_filter
    FROM risk_bands
), tried AS (
    SELECT symbol, trade_date, pct, momentum,
           unnest((SELECT list(policies) FROM policies), recursive := true)
    FROM priced_signals WHERE on_rebalance
), decided AS (
    SELECT *, CASE WHEN pct >= buy_cutoff THEN if(regime_filter AND momentum <= 0, 0, 1)
                   WHEN pct <= sell_cutoff AND NOT long_only
                   THEN if(regime_filter AND momentum >= 0, 0, -1)
                   ELSE 0 END AS signal
    FROM tried
), compared AS (
    SELECT *, lag(signal, 1, 0) OVER (
               PARTITION BY symbol, risk_band, long_only, regime_filter ORDER BY trade_date
           ) AS previous
    FROM decided
)
SELECT symbol, risk_band, long_only, regime_filter,
       count(*) FILTER (signal = 1) AS longs, count(*) FILTER (signal = 0) AS flats,
       count(*) FILTER (signal = -1) AS shorts, count(*) FILTER (signal <> previous) AS changes
FROM compared
GROUP BY ALL
