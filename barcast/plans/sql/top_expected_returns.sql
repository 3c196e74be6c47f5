-- Each Friday's ten highest forecasts.
-- uses: stored_forecasts
SELECT trade_date,
       (row_number() OVER (PARTITION BY trade_date ORDER BY pred DESC, symbol))::INT AS place,
       symbol, pred, exp(pred) - 1 AS simple_return
FROM stored_forecasts
WHERE isodow(trade_date) = 5
QUALIFY place <= 10
