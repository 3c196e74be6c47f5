-- Levels 1.5 and 3 average true ranges from the close.
-- uses: complete_features, average_true_range
SELECT symbol, trade_date, close, atr_pct,
       round_even(close * (1 - 1.5e0 * atr_pct) * 100, 0) / 100 AS long_stop,
       round_even(close * (1 + 3e0 * atr_pct) * 100, 0) / 100 AS long_take,
       round_even(close * (1 + 1.5e0 * atr_pct) * 100, 0) / 100 AS short_stop,
       round_even(close * (1 - 3e0 * atr_pct) * 100, 0) / 100 AS short_take
FROM complete_features JOIN average_true_range USING (symbol, trade_date)
