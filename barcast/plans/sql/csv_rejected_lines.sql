-- The faulty lines of the price files.
-- uses: price_lines, csv_lines
SELECT symbol, line_no,
       CASE WHEN overlong THEN 'extra_cells' WHEN trade_date IS NULL THEN 'bad_date'
            ELSE 'bad_number' END AS reason,
       line
FROM price_lines JOIN csv_lines USING (symbol, line_no)
WHERE kind = 'bars' AND (overlong OR trade_date IS NULL OR junk_cells > 0)
