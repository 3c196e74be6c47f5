-- The saved position of every symbol that is listed or has a file.
WITH objects AS (
    SELECT symbol, CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{')
                        THEN content END AS doc
    FROM watchlist FULL JOIN position_files USING (symbol)
), fields AS (
    SELECT symbol, doc, json_extract_string(doc, '$.last_ts')[1:10] AS stamp,
           list_transform(['$.position', '$.stop', '$.take'], lambda path:
               CASE WHEN json_type(doc, path) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN try_cast(json_extract_string(doc, path) AS DOUBLE) END) AS amounts
    FROM objects
)
SELECT symbol, doc IS NOT NULL AS readable,
       if(amounts[1] IN (-1, 1), amounts[1], 0)::INT AS position,
       if(isfinite(amounts[2]), amounts[2], NULL) AS stop,
       if(isfinite(amounts[3]), amounts[3], NULL) AS take,
       if(regexp_full_match(stamp, '\d{4}-\d\d-\d\d'), try_cast(stamp AS DATE), NULL) AS last_ts
FROM fields
