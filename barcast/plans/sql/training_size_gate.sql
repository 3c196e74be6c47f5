-- How many rows of each symbol survive each step.
-- uses: stored_bars, forward_return
SELECT symbol, count(*) AS bars, count(r.trade_date) AS complete_rows, count(fwd) AS labelled_rows,
       least(count(fwd), 252) AS train_rows, count(fwd) >= 150 AS eligible
FROM stored_bars LEFT JOIN forward_return r USING (symbol, trade_date)
GROUP BY symbol
