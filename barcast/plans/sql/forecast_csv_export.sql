-- What each symbol's exported forecast file must hold.
-- uses: stored_forecasts
SELECT symbol, 'Date,pred' AS header, count(*) AS lines,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       last(pred ORDER BY trade_date) AS last_pred, 0::BIGINT AS empty_cells
FROM stored_forecasts
GROUP BY symbol
