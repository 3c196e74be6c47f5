-- The place of each known column in each price file.
-- uses: csv_cells
WITH places AS (
    SELECT f.symbol, count(col)::INT AS header_cells,
           min(col) FILTER (lower(cell) = 'date') AS date_col,
           min(col) FILTER (lower(cell) = 'open') AS open_col,
           min(col) FILTER (lower(cell) = 'high') AS high_col,
           min(col) FILTER (lower(cell) = 'low') AS low_col,
           min(col) FILTER (lower(cell) = 'close') AS close_col,
           min(col) FILTER (lower(cell) IN ('adj close', 'adj_close', 'adjclose')) AS adj_close_col,
           min(col) FILTER (lower(cell) IN ('volume', 'vol')) AS volume_col
    FROM bar_files f
    LEFT JOIN csv_cells c ON c.symbol = f.symbol AND kind = 'bars' AND place = 1
    GROUP BY f.symbol
)
SELECT *, concat_ws(',',
           if(date_col IS NULL, 'date', NULL), if(open_col IS NULL, 'open', NULL),
           if(high_col IS NULL, 'high', NULL), if(low_col IS NULL, 'low', NULL),
           if(close_col IS NULL, 'close', NULL)) AS missing
FROM places
