-- The newer of each symbol's position file and last recorded rebalance.
-- uses: position_scan, recorded_rebalances
SELECT * FROM (
    SELECT symbol, 'ledger' AS origin, position, stop, take, last_ts FROM recorded_rebalances
    UNION ALL
    SELECT symbol, if(readable, 'file', 'default'), position, stop, take, last_ts FROM position_scan
)
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY last_ts DESC NULLS LAST, origin = 'ledger'
) = 1
