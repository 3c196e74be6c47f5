-- Every cell of every CSV line, read as text, as a number and as a UTC day.
-- uses: csv_lines
WITH raw AS (
    SELECT kind, symbol, line_no, place, generate_subscripts(cells, 1)::INT AS col,
           trim(unnest(cells), ' ') AS raw_cell
    FROM csv_lines
), unquoted AS (
    SELECT * EXCLUDE (raw_cell),
           if(raw_cell LIKE '"%"', trim(replace(raw_cell[2:-2], '""', '"'), ' '), raw_cell) AS cell
    FROM raw
)
SELECT *,
       CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS amount,
       CASE WHEN regexp_full_match(cell, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(cell, '%m/%d/%Y')::DATE
            WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') THEN try_cast(cell AS DATE)
            WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
            THEN (try_strptime(replace(cell[1:19], 'T', ' '), '%Y-%m-%d %H:%M:%S')
                  - if(cell[20] = '-', -1, 1)
                    * coalesce(try_cast(cell[21:] || ':00' AS INTERVAL), INTERVAL 0 HOUR))::DATE
       END AS utc_day
FROM unquoted
