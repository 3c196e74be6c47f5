-- Every row of the forecast history and of the ledger.
-- uses: stored_forecasts
SELECT 'ledger' AS store, symbol, trade_date,
       row_number() OVER (PARTITION BY symbol, trade_date ORDER BY entry_id) AS run_no,
       signal_action, action_applied, position, close, pred, pct, stop, take
FROM run_ledger
UNION ALL BY NAME
SELECT 'forecasts' AS store, symbol, trade_date, 1 AS run_no, pred FROM stored_forecasts
