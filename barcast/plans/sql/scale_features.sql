-- Training features divided by their deviation within the symbol.
-- uses: training_window
SELECT symbol, trade_date,
       COLUMNS(* EXCLUDE (symbol, trade_date)) / if(
           stddev_pop(COLUMNS(* EXCLUDE (symbol, trade_date))) OVER (PARTITION BY symbol) < 1e-9, 1,
           stddev_pop(COLUMNS(* EXCLUDE (symbol, trade_date))) OVER (PARTITION BY symbol))
FROM (SELECT * EXCLUDE (recency, fwd) FROM training_window)
