-- Each listed symbol's file or cache, continued with the bars of its own feed.
-- uses: price_history_load, vendor_first_load
WITH held AS (
    FROM price_history_load WHERE source IN ('local', 'cache') AND NOT topped_up
), topped_up AS (
    SELECT symbol, trade_date, open, high, low, close, volume, false AS is_new FROM held
    UNION ALL
    SELECT symbol, trade_date, open, high, low, close, volume, true
    FROM vendor_first_load
    LEFT JOIN (SELECT symbol, max(trade_date) AS mark FROM held GROUP BY symbol) USING (symbol)
    WHERE mark IS NULL OR trade_date > mark
)
SELECT * FROM topped_up LEFT JOIN (
    SELECT DISTINCT symbol, source AS feed_vendor, source_ticker AS feed_ticker
    FROM vendor_first_load
) USING (symbol)
