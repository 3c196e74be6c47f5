-- Bars per Saturday-to-Friday week.
SELECT symbol, trade_date + ((12 - isodow(trade_date)) % 7)::INT AS week_end,
       count(DISTINCT trade_date) AS bars, max(trade_date) AS last_date,
       bool_or(isodow(trade_date) = 5) AS has_rebalance
FROM daily_bars
GROUP BY 1, 2
