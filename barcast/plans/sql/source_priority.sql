-- What each source has for each listed symbol.
-- uses: csv_file_check, stored_bars, vendor_first_load
SELECT symbol,
       CASE WHEN in_file > 0 THEN 'local' WHEN in_cache > 0 THEN 'cache'
            ELSE coalesce(vendor, 'none') END AS source,
       coalesce(in_file, 0) AS local_bars, coalesce(in_cache, 0) AS cache_bars,
       coalesce(downloaded, 0) AS download_bars, download_ticker
FROM watchlist
LEFT JOIN (SELECT symbol, bars AS in_file FROM csv_file_check WHERE status = 'ok') USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS in_cache FROM stored_bars GROUP BY ALL) USING (symbol)
LEFT JOIN (
    SELECT symbol, source AS vendor, source_ticker AS download_ticker, count(*) AS downloaded
    FROM vendor_first_load GROUP BY ALL
) USING (symbol)
