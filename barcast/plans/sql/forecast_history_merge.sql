-- Stored forecasts, and those from files for the other dates.
-- uses: stored_forecasts, forecast_files_scan
SELECT symbol, trade_date, pred, false AS is_new FROM stored_forecasts
UNION ALL
SELECT *, true FROM forecast_files_scan ANTI JOIN stored_forecasts USING (symbol, trade_date)
