-- Stored forecasts against the returns that followed.
-- uses: stored_forecasts, forward_return
SELECT symbol, count(*) AS forecasts, count(fwd) AS scored, avg(pred - fwd) AS bias,
       sqrt(avg(pow(pred - fwd, 2))) AS rmse, avg((sign(pred) = sign(fwd))::INT) AS hit_rate
FROM stored_forecasts LEFT JOIN forward_return USING (symbol, trade_date)
GROUP BY symbol
