-- Range and change within a bar.
-- uses: stored_bars
SELECT symbol, trade_date, (high - low) / nullif(close, 0) AS hl_range,
       (close - open) / nullif(open, 0) AS oc_change
FROM stored_bars
