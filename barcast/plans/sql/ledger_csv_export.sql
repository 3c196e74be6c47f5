-- What each symbol's exported ledger file must hold.
SELECT symbol, 'Date,Signal,Applied,Pos,Close,Pred,Pct,Stop,Take' AS header, count(*) AS lines,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       last(position ORDER BY trade_date) AS last_position,
       8 * count(*) - count(signal_action) - count(action_applied) - count(position)
           - count(close) - count(pred) - count(pct) - count(stop) - count(take) AS empty_cells
FROM (
    SELECT * FROM run_ledger
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY entry_id DESC) = 1
)
GROUP BY symbol
