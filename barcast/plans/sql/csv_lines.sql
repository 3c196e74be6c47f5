-- The non-blank lines of all CSV files; place 1 is the header.
WITH files AS (
    SELECT 'bars' AS kind, symbol, content FROM bar_files
    UNION ALL SELECT 'forecasts', symbol, content FROM forecast_files
), split AS (
    SELECT kind, symbol,
           regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS texts
    FROM files
), numbered AS (
    SELECT kind, symbol, generate_subscripts(texts, 1)::INT AS line_no, unnest(texts) AS line
    FROM split
)
SELECT *, row_number() OVER (PARTITION BY kind, symbol ORDER BY line_no) AS place,
       regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1) AS cells
FROM numbered
WHERE trim(line, ' ') <> ''
