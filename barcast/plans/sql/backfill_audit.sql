-- What a top-up adds per symbol.
-- uses: incremental_backfill
SELECT symbol, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added,
       count(*) AS rows_after, max(trade_date) FILTER (NOT is_new) AS last_before,
       max(trade_date) AS last_after
FROM incremental_backfill
GROUP BY symbol
