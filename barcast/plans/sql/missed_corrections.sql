-- Updates within the stored period that the store doesn't reflect.
-- uses: compared_updates
SELECT symbol, trade_date, if(is_stored, 'revised', 'gap') AS kind, fields, stored_close,
       close AS vendor_close, fetched_at
FROM compared_updates
WHERE trade_date <= last_date AND fields <> ''
