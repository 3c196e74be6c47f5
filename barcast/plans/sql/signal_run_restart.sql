-- What the stores hold after one uninterrupted run.
-- uses: latest_signals, position_update, ledger_append
SELECT symbol, s.trade_date, s.action_applied, p.position, p.stop, p.take, p.last_ts,
       count(*) AS ledger_rows, count(*) FILTER (l.trade_date = s.trade_date) AS rows_on_date
FROM latest_signals s
JOIN position_update p USING (symbol)
JOIN ledger_append l USING (symbol)
GROUP BY ALL
