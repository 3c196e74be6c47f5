-- The dates on which forecast history and ledger disagree.
-- uses: stored_forecasts
WITH entered AS (
    SELECT symbol, trade_date, count(*) AS runs,
           last(if(isfinite(pred), pred, NULL) ORDER BY entry_id) AS ledger_pred
    FROM run_ledger GROUP BY symbol, trade_date
)
SELECT symbol, trade_date,
       CASE WHEN runs IS NULL THEN 'no_ledger_row' WHEN pred IS NULL THEN 'no_forecast'
            WHEN ledger_pred IS DISTINCT FROM pred THEN 'pred_differs'
            WHEN runs > 1 THEN 'repeated_run' END AS issue,
       coalesce(runs, 0) AS ledger_rows, pred AS stored_pred, ledger_pred
FROM stored_forecasts FULL JOIN entered USING (symbol, trade_date)
WHERE issue IS NOT NULL
