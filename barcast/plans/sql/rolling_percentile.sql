-- Each stored forecast's mid-rank in its ranking history.
-- uses: ranking_histories, stored_forecasts
SELECT f.symbol, f.trade_date, f.pred, count(h.pred)::INT AS history_n,
       (count(*) FILTER (h.pred < f.pred) + 0.5e0 * count(*) FILTER (h.pred = f.pred))
           / nullif(count(h.pred), 0) AS pct
FROM stored_forecasts f
LEFT JOIN ranking_histories h ON h.symbol = f.symbol AND h.as_of = f.trade_date
GROUP BY ALL
