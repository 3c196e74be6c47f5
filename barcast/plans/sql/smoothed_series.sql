-- The exponential averages of every bar, each from those of the bar before.
-- A `*_steps` column counts the bars since the average last had an input.
-- uses: stored_bars
WITH RECURSIVE numbered AS (
    SELECT symbol, trade_date, close, row_number() OVER w AS bar_no,
           greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w))
               AS true_range
    FROM stored_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), weighted AS MATERIALIZED (
    SELECT *, bar_no - lag(if(close IS NULL, NULL, bar_no) IGNORE NULLS) OVER w AS close_steps,
           bar_no - lag(if(true_range IS NULL, NULL, bar_no) IGNORE NULLS) OVER w AS range_steps,
           2e0 / 13 AS a12, 2e0 / 27 AS a26, 2e0 / 15 AS a14,
           pow(1 - a12, close_steps) AS w12, pow(1 - a26, close_steps) AS w26,
           pow(1 - a14, range_steps) AS w14
    FROM numbered
    WINDOW w AS (PARTITION BY symbol ORDER BY bar_no)
), walk (symbol, bar_no, ema12, ema26, macd_signal, atr) AS (
    SELECT symbol, bar_no, close, close, close - close, true_range FROM weighted WHERE bar_no = 1
    UNION ALL
    SELECT b.symbol, b.bar_no,
           coalesce((w12 * ema12 + a12 * close) / (w12 + a12), ema12, close) AS fast,
           coalesce((w26 * ema26 + a26 * close) / (w26 + a26), ema26, close) AS slow,
           coalesce(0.8e0 * macd_signal + 0.2e0 * (fast - slow), fast - slow),
           coalesce((w14 * atr + a14 * true_range) / (w14 + a14), atr, true_range)
    FROM walk JOIN weighted b ON b.symbol = walk.symbol AND b.bar_no = walk.bar_no + 1
)
SELECT symbol, trade_date, close, true_range, ema12, ema26, macd_signal, atr
FROM walk JOIN weighted USING (symbol, bar_no)
