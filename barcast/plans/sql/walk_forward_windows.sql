-- The training window of every Friday.
-- uses: known_labels
SELECT symbol, trade_date, len(labels) AS train_rows, train_start, train_end,
       list_avg(labels) AS label_mean, list_stddev_pop(labels) AS label_sd
FROM known_labels
WHERE isodow(trade_date) = 5
