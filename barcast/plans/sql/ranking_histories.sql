-- For every stored forecast, dated `as_of`, the up to 20 earlier ones it is ranked against.
-- uses: stored_forecasts
SELECT symbol, earlier.trade_date, today.trade_date AS as_of,
       (row_number() OVER (
           PARTITION BY symbol, today.trade_date ORDER BY earlier.trade_date DESC
       ))::INT AS recency,
       earlier.pred
FROM stored_forecasts today
JOIN stored_forecasts earlier USING (symbol)
LEFT JOIN watchlist USING (symbol)
WHERE earlier.trade_date < today.trade_date
  AND (rebalance = 'D' OR isodow(earlier.trade_date) = 5)
QUALIFY recency <= 20
