-- The store after every update has replaced or added its bar.
-- uses: stored_bars, compared_updates
SELECT symbol, trade_date, open, high, low, close, volume,
       CASE WHEN NOT is_stored THEN 'inserted' WHEN fields <> '' THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM compared_updates
UNION ALL
SELECT *, 'unchanged' FROM stored_bars ANTI JOIN compared_updates USING (symbol, trade_date)
