-- The latest complete delivery per vendor, ticker and day.
-- uses: complete_deliveries
SELECT * EXCLUDE (quote_id) FROM complete_deliveries
QUALIFY row_number() OVER (
    PARTITION BY vendor, ticker, trade_date ORDER BY fetched_at DESC, quote_id DESC
) = 1
