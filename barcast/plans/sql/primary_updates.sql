-- The primary vendor's bars for stored symbols.
-- uses: vendor_bars_clean, last_stored_dates
SELECT symbol, trade_date, open, high, low, close, volume, fetched_at, last_date
FROM vendor_bars_clean JOIN last_stored_dates ON ticker = symbol
WHERE vendor = 'primary'
