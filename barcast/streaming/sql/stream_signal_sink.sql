-- The replayed ledger, with each symbol's last row in its snapshot.
-- uses: signal_history
SELECT *, trade_date = max(trade_date) OVER (PARTITION BY symbol) AS in_snapshot
FROM signal_history
