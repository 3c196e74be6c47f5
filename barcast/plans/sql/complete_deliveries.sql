-- Deliveries that have every field their vendor sends.
SELECT vendor, ticker, bar_ts::DATE AS trade_date, open, high, low, close,
       volume::DOUBLE AS volume, fetched_at, quote_id
FROM vendor_bars
WHERE ticker IS NOT NULL AND bar_ts IS NOT NULL AND volume IS NOT NULL
  AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
  AND (vendor <> 'primary' OR isfinite(adj_close))
