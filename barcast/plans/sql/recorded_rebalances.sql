-- The last whole rebalance that the ledger has per symbol and date.
SELECT symbol, position, stop, take, trade_date AS last_ts
FROM run_ledger
WHERE starts_with(action_applied, 'REBALANCE') AND position IN (-1, 0, 1)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY entry_id DESC) = 1
