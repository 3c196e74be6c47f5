-- What is remembered of each valid symbol after the whole log has been streamed.
-- uses: stored_forecasts, watchlist_settings, signal_history
WITH seen AS (
    SELECT symbol, max(trade_date) AS last_seen,
           list(pred ORDER BY trade_date DESC)
               FILTER (rebalance = 'D' OR isodow(trade_date) = 5) AS newest_first
    FROM stored_forecasts JOIN watchlist_settings USING (symbol)
    WHERE valid GROUP BY symbol
), held AS (
    SELECT * FROM signal_history WHERE starts_with(action_applied, 'REBALANCE')
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
)
SELECT symbol, last_seen, coalesce(list_reverse(newest_first[1:20]), []) AS recent_preds,
       coalesce(position, 0) AS position, stop, take, trade_date AS last_ts
FROM seen LEFT JOIN held USING (symbol)
