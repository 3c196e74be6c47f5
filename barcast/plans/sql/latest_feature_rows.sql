-- Each symbol's newest complete row.
-- uses: complete_features, stored_bars
SELECT symbol, trade_date,
       (SELECT count(*) FROM stored_bars b
        WHERE b.symbol = c.symbol AND b.trade_date > c.trade_date) AS newer_bars,
       * EXCLUDE (symbol, trade_date, row_no)
FROM (SELECT * FROM complete_features QUALIFY row_no = max(row_no) OVER (PARTITION BY symbol)) c
