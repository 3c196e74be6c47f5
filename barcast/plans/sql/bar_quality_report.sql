-- Faults per symbol.
-- uses: bars_store_compact
SELECT symbol, sum(versions)::BIGINT AS raw_rows, count(*) AS bars,
       count(*) FILTER (versions > 1) AS repeated_dates,
       count(*) FILTER (close IS NULL) AS missing_close,
       count(*) FILTER (open IS NULL OR high IS NULL OR low IS NULL) AS missing_other_price,
       count(*) FILTER (volume IS NULL) AS missing_volume,
       count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS nonpositive_price,
       count(*) FILTER (high < low) AS high_below_low,
       max(gap)::INT AS longest_gap_days
FROM (
    SELECT *, trade_date - lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS gap
    FROM bars_store_compact
)
GROUP BY symbol
