-- Each stored forecast's mid-rank among its training labels.
-- uses: known_labels, stored_forecasts
SELECT symbol, trade_date, pred, len(labels) AS train_rows,
       (len(list_filter(labels, lambda y: y < pred))
        + 0.5e0 * len(list_filter(labels, lambda y: y = pred))) / len(labels) AS pct
FROM stored_forecasts JOIN known_labels USING (symbol, trade_date)
