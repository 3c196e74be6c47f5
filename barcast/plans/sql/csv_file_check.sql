-- The verdict on each price file.
-- uses: csv_lines, csv_header_map, csv_rejected_lines, bars_csv_scan
SELECT symbol,
       CASE WHEN header_cells = 0 THEN 'empty'
            WHEN missing <> '' THEN 'missing_column'
            WHEN list_contains(reasons, 'extra_cells') THEN 'extra_cells'
            WHEN list_contains(reasons, 'bad_number') THEN 'bad_number'
            WHEN first_date IS NULL THEN 'no_rows' ELSE 'ok' END AS status,
       coalesce(line_count, 0) AS data_lines, coalesce(bar_count, 0) AS bars, first_date, last_date
FROM csv_header_map
LEFT JOIN (SELECT symbol, list(reason) AS reasons FROM csv_rejected_lines GROUP BY 1) USING (symbol)
LEFT JOIN (
    SELECT symbol, count(*) - 1 AS line_count FROM csv_lines WHERE kind = 'bars' GROUP BY 1
) USING (symbol)
LEFT JOIN (
    SELECT symbol, count(*) AS bar_count,
           min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM bars_csv_scan GROUP BY 1
) USING (symbol)
