-- Each update with the fields in which it differs from the stored bar.
-- uses: stored_bars, primary_updates
SELECT u.*, s.symbol IS NOT NULL AS is_stored, s.close AS stored_close,
       concat_ws(',',
           if(u.open = s.open, NULL, 'open'), if(u.high = s.high, NULL, 'high'),
           if(u.low = s.low, NULL, 'low'), if(u.close = s.close, NULL, 'close'),
           if(u.volume = s.volume, NULL, 'volume')) AS fields
FROM primary_updates u LEFT JOIN stored_bars s USING (symbol, trade_date)
