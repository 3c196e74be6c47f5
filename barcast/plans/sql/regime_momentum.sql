-- The return since the 126th earlier complete row.
-- uses: complete_features
SELECT today.symbol, today.trade_date, today.close, today.close / earlier.close - 1 AS momentum,
       CASE sign(momentum) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' END AS regime
FROM complete_features today
LEFT JOIN complete_features earlier
    ON earlier.symbol = today.symbol AND earlier.row_no = today.row_no - 126
