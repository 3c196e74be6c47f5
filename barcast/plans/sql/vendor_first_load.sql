-- The bars of the first vendor and ticker that has any for a listed symbol.
-- uses: vendor_bars_clean
WITH candidates AS (
    SELECT symbol, 1 AS preference, 'primary' AS vendor, symbol AS ticker FROM watchlist
    UNION ALL SELECT symbol, 2, 'primary', alt_symbol FROM watchlist
    UNION ALL SELECT symbol, 3, 'backup', symbol FROM watchlist
    UNION ALL SELECT symbol, 4, 'backup', symbol || '.US' FROM watchlist
)
SELECT symbol, trade_date, open, high, low, close, volume,
       vendor AS source, ticker AS source_ticker
FROM candidates JOIN vendor_bars_clean USING (vendor, ticker)
WHERE vendor <> 'primary' OR trade_date >= fetched_at::DATE - INTERVAL 96 MONTH
QUALIFY preference = min(preference) OVER (PARTITION BY symbol)
