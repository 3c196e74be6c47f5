-- The first usable forecast per symbol and date.
SELECT symbol, trade_date, forecast_id, pred
FROM forecast_log
WHERE trade_date IS NOT NULL AND isfinite(pred)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY forecast_id) = 1
