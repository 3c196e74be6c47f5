-- The typed data lines of the price files that have all required columns.
-- uses: csv_cells, csv_header_map
SELECT symbol, line_no, count(*) > min(header_cells) AS overlong,
       min(utc_day) FILTER (col = date_col) AS trade_date,
       min(amount) FILTER (col = open_col) AS open,
       min(amount) FILTER (col = high_col) AS high,
       min(amount) FILTER (col = low_col) AS low,
       min(amount) FILTER (col = close_col) AS close,
       if(min(volume_col) IS NULL, 0, min(amount) FILTER (col = volume_col)) AS volume,
       count(*) FILTER (
           col IN (open_col, high_col, low_col, close_col, volume_col)
           AND amount IS NULL AND lower(cell) NOT IN ('', 'na', 'n/a', 'nan', 'null')
       ) AS junk_cells
FROM csv_cells JOIN csv_header_map USING (symbol)
WHERE kind = 'bars' AND place > 1 AND missing = ''
GROUP BY symbol, line_no
