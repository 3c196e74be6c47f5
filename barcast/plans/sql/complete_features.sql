-- The bars that lack no feature.
-- uses: feature_matrix, stored_bars
SELECT symbol, trade_date, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS row_no,
       close, f.* EXCLUDE (symbol, trade_date)
FROM (SELECT * FROM feature_matrix WHERE COLUMNS(*) IS NOT NULL) f
JOIN stored_bars USING (symbol, trade_date)
