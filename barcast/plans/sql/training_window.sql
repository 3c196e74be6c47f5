-- The newest 252 labelled rows of symbols that have at least 150.
-- uses: training_set
SELECT symbol, trade_date,
       (row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC))::INT AS recency,
       * EXCLUDE (symbol, trade_date, label_date)
FROM training_set
QUALIFY recency <= 252 AND count(*) OVER (PARTITION BY symbol) >= 150
