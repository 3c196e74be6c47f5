-- For every row that can be forecast, the dates and labels of its training window.
-- uses: complete_features, forward_return
SELECT symbol, trade_date, list(fwd) OVER w AS labels,
       min(trade_date) OVER w AS train_start, max(trade_date) OVER w AS train_end
FROM complete_features JOIN forward_return USING (symbol, trade_date)
WINDOW w AS (PARTITION BY symbol ORDER BY row_no ROWS BETWEEN 261 PRECEDING AND 10 PRECEDING)
QUALIFY row_no >= 160
