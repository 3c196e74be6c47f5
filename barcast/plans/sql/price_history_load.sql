-- The bars of each listed symbol's winning source.
-- uses: source_priority, bars_csv_scan, csv_file_check, vendor_bars_clean
-- uses: stored_bars, vendor_first_load
WITH offers AS (
    SELECT *, 'local' AS source, false AS topped_up FROM bars_csv_scan
    UNION ALL
    SELECT symbol, trade_date, open, high, low, close, volume, 'local', true
    FROM vendor_bars_clean JOIN csv_file_check ON ticker = symbol
    WHERE vendor = 'primary' AND trade_date > last_date
    UNION ALL SELECT *, 'cache', false FROM stored_bars
    UNION ALL SELECT * EXCLUDE (source_ticker), false FROM vendor_first_load
)
SELECT * FROM offers SEMI JOIN source_priority USING (symbol, source)
