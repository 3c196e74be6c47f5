-- The ledger after the latest signals.
-- uses: latest_signals
SELECT symbol, trade_date,
       row_number() OVER (PARTITION BY symbol, trade_date ORDER BY entry_id) AS run_no,
       signal_action, action_applied, position, close, pred, pct, stop, take, false AS is_new
FROM run_ledger
UNION ALL
SELECT symbol, trade_date, 1,
       signal_action, action_applied, position, close, pred, pct, stop, take, true
FROM latest_signals ANTI JOIN run_ledger USING (symbol, trade_date)
