-- The first readable forecast per symbol and date in the forecast files.
-- uses: csv_lines, csv_cells
WITH cells AS (
    SELECT * FROM csv_cells WHERE kind = 'forecasts'
), dated AS (
    SELECT symbol, count(*) AS width, coalesce(min(col) FILTER (cell = 'Date'), 1) AS date_col
    FROM cells WHERE place = 1 GROUP BY symbol
), layouts AS (
    SELECT symbol, width, date_col,
           coalesce(min(col) FILTER (cell = 'pred'), min(col)) AS pred_col
    FROM cells JOIN dated USING (symbol) WHERE place = 1 AND col <> date_col GROUP BY ALL
), typed AS (
    SELECT symbol, line_no, min(utc_day) FILTER (col = date_col) AS trade_date,
           min(amount) FILTER (col = pred_col) AS pred
    FROM cells JOIN layouts USING (symbol)
    WHERE place > 1 GROUP BY symbol, line_no HAVING count(*) <= min(width)
)
SELECT symbol, trade_date, arg_min(pred, line_no) AS pred
FROM typed
WHERE trade_date IS NOT NULL AND pred IS NOT NULL
GROUP BY symbol, trade_date
