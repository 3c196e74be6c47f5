-- The rebuilt ledger under five rebalance weekdays and two regime margins.
-- uses: stored_forecasts, fallback_percentile, regime_momentum, stop_take_levels, watchlist_settings
WITH weekdays(rebalance, day) AS (
    VALUES ('W-MON', 1), ('W-TUE', 2), ('W-WED', 3), ('W-THU', 4), ('W-FRI', 5)
), compared AS (
    SELECT symbol, today.trade_date, isodow(earlier.trade_date) AS day,
           (1 + sign(today.pred - earlier.pred)) / 2 AS beaten
    FROM stored_forecasts today JOIN stored_forecasts earlier USING (symbol)
    WHERE earlier.trade_date < today.trade_date
    QUALIFY row_number() OVER (
        PARTITION BY symbol, today.trade_date, day ORDER BY earlier.trade_date DESC
    ) <= 20
), ranks AS (
    SELECT symbol, trade_date, day, sum(beaten) / count(*) AS rank FROM compared GROUP BY ALL
), signals AS (
    SELECT symbol, weekdays.rebalance, margin_percent, trade_date, l.close, pred,
           coalesce(rank, f.pct) AS place, isodow(trade_date) = day AS on_rebalance,
           CASE WHEN place >= buy_cutoff THEN 1
                WHEN place <= sell_cutoff AND NOT long_only THEN -1 ELSE 0 END AS raw,
           CASE WHEN regime_filter AND raw = 1 AND momentum <= -margin_percent / 100 THEN 0
                WHEN regime_filter AND raw = -1 AND momentum >= margin_percent / 100 THEN 0
                ELSE raw END AS signal,
           CASE signal WHEN 1 THEN long_stop WHEN -1 THEN short_stop END AS stop,
           CASE signal WHEN 1 THEN long_take WHEN -1 THEN short_take END AS take
    FROM fallback_percentile f
    JOIN regime_momentum USING (symbol, trade_date)
    JOIN stop_take_levels l USING (symbol, trade_date)
    JOIN watchlist_settings USING (symbol)
    CROSS JOIN weekdays CROSS JOIN (VALUES (0), (5)) margins(margin_percent)
    LEFT JOIN ranks USING (symbol, trade_date, day)
    WHERE valid
)
SELECT symbol, rebalance, margin_percent, s.trade_date,
       ['SELL/SHORT', 'HOLD/FLAT', 'BUY/LONG'][s.signal + 2] AS signal_action,
       CASE WHEN s.on_rebalance THEN 'REBALANCE→' || ['SHORT', 'FLAT', 'LONG'][s.signal + 2]
            WHEN s.signal = coalesce(r.signal, 0) THEN 'NO_CHANGE'
            ELSE 'PENDING_REBALANCE' END AS action_applied,
       coalesce(r.signal, 0) AS position, s.close, s.pred, s.place AS pct, r.stop, r.take
FROM signals s ASOF LEFT JOIN (FROM signals WHERE on_rebalance) r
    USING (symbol, rebalance, margin_percent, trade_date)
