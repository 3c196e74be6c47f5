-- The store after taking each delivery whose day was newer than all seen before it.
-- uses: stored_bars, complete_deliveries, last_stored_dates
WITH arrivals AS (
    SELECT * FROM complete_deliveries JOIN last_stored_dates ON ticker = symbol
    WHERE vendor = 'primary' AND trade_date > last_date
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date, fetched_at ORDER BY quote_id DESC
    ) = 1
)
SELECT *, false AS is_new FROM stored_bars
UNION ALL
SELECT symbol, trade_date, open, high, low, close, volume, true
FROM arrivals
QUALIFY trade_date > coalesce(max(trade_date) OVER (
    PARTITION BY symbol ORDER BY fetched_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
), last_date)
