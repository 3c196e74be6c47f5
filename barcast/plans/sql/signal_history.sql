-- Every signal with the position from the latest rebalance up to it.
-- uses: priced_signals
SELECT s.symbol, s.trade_date, s.signal_action,
       CASE WHEN s.on_rebalance THEN s.rebalance_action
            WHEN s.signal = coalesce(r.signal, 0) THEN 'NO_CHANGE'
            ELSE 'PENDING_REBALANCE' END AS action_applied,
       coalesce(r.signal, 0) AS position, s.close, s.pred, s.pct,
       r.suggested_stop AS stop, r.suggested_take AS take
FROM priced_signals s
ASOF LEFT JOIN (SELECT * FROM priced_signals WHERE on_rebalance) r
    ON r.symbol = s.symbol AND r.trade_date <= s.trade_date
