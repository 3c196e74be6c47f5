-- The log return to the tenth later complete row.
-- uses: complete_features
SELECT today.symbol, today.trade_date, later.trade_date AS label_date,
       ln(later.close) - ln(today.close) AS fwd
FROM complete_features today
LEFT JOIN complete_features later
    ON later.symbol = today.symbol AND later.row_no = today.row_no + 10
