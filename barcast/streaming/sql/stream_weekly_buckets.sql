-- Distinct deliveries per feed and week.
SELECT vendor, ticker, bar_ts::DATE + ((12 - isodow(bar_ts)) % 7)::INT AS week_end,
       count(DISTINCT quote_id) AS deliveries,
       min(bar_ts)::DATE AS first_date, max(bar_ts)::DATE AS last_date,
       bool_or(isodow(bar_ts) = 5) AS has_rebalance
FROM vendor_bars
WHERE ticker IS NOT NULL AND bar_ts IS NOT NULL
GROUP BY 1, 2, 3
