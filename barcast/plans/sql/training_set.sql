-- Complete rows that have a label.
-- uses: complete_features, forward_return
SELECT * EXCLUDE (row_no, close)
FROM complete_features JOIN forward_return USING (symbol, trade_date)
WHERE fwd IS NOT NULL
