-- Recent bars with gaps filled by the training window's medians.
-- uses: feature_matrix, training_window
WITH medians AS (
    SELECT symbol, min(trade_date) AS first_date,
           median(COLUMNS(* EXCLUDE (symbol, trade_date, recency, fwd)))
    FROM training_window GROUP BY symbol
), counted AS (
    SELECT *, 17 - list_count([*COLUMNS(* EXCLUDE (symbol, trade_date))]) AS filled
    FROM feature_matrix
)
SELECT symbol, trade_date,
       coalesce(f.ret1, m.ret1) AS ret1,
       coalesce(f.ret5, m.ret5) AS ret5,
       coalesce(f.ret10, m.ret10) AS ret10,
       coalesce(f.vol10, m.vol10) AS vol10,
       coalesce(f.vol20, m.vol20) AS vol20,
       coalesce(f.ma10_ratio, m.ma10_ratio) AS ma10_ratio,
       coalesce(f.ma20_ratio, m.ma20_ratio) AS ma20_ratio,
       coalesce(f.ma50_ratio, m.ma50_ratio) AS ma50_ratio,
       coalesce(f.ma200_ratio, m.ma200_ratio) AS ma200_ratio,
       coalesce(f.rsi14, m.rsi14) AS rsi14,
       coalesce(f.macd, m.macd) AS macd,
       coalesce(f.macd_signal, m.macd_signal) AS macd_signal,
       coalesce(f.macd_hist, m.macd_hist) AS macd_hist,
       coalesce(f.bb_z, m.bb_z) AS bb_z,
       coalesce(f.vol_z, m.vol_z) AS vol_z,
       coalesce(f.hl_range, m.hl_range) AS hl_range,
       coalesce(f.oc_change, m.oc_change) AS oc_change,
       filled::INT AS filled
FROM counted f JOIN medians m USING (symbol)
WHERE trade_date >= first_date
