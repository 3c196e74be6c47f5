-- Each feature of the newest complete row against its values in the training window.
-- uses: training_window, latest_feature_rows
WITH trained AS (
    SELECT symbol, feature, min(value) AS train_min, max(value) AS train_max,
           avg(value) AS mean, stddev_pop(value) AS deviation
    FROM (UNPIVOT training_window ON COLUMNS(* EXCLUDE (symbol, trade_date, recency, fwd))
          INTO NAME feature VALUE value)
    GROUP BY symbol, feature
), newest AS (
    UNPIVOT latest_feature_rows ON COLUMNS(* EXCLUDE (symbol, trade_date, newer_bars, close))
    INTO NAME feature VALUE value
)
SELECT symbol, trade_date, feature, value, train_min, train_max,
       if(deviation >= 1e-9, (value - mean) / deviation, NULL) AS z_score,
       greatest(train_min - value, value - train_max) > 1e-9 AS out_of_range
FROM newest JOIN trained USING (symbol, feature)
