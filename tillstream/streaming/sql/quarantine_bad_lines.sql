WITH split AS (
    SELECT *, [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            FOR x IN string_split(line, ',')] AS f
    FROM landing_lines
),
numbers AS (
    SELECT *, [if(regexp_full_match(x, '[+-]?[0-9]+'), try_cast(x AS BIGINT), NULL) FOR x IN f] AS n
    FROM split
),
laid_out AS (
    SELECT *, CASE feed
            WHEN 'user_behavior' THEN 'LLIST'
            WHEN 'logins' THEN 'LSST'
            WHEN 'order_events' THEN 'LSST'
            WHEN 'ad_clicks' THEN 'LLSST'
            WHEN 'receipts' THEN 'SST'
        END AS layout
    FROM numbers
)
SELECT seq, feed, file_name, line,
    CASE
        WHEN layout IS NULL THEN 'unknown_feed'
        WHEN f = [''] THEN 'blank'
        WHEN len(f) < len(layout) THEN 'too_few_fields'
        WHEN (layout[1] = 'L' AND n[1] IS NULL)
            OR (layout[2] = 'L' AND n[2] IS NULL)
            OR (layout[3] = 'I' AND try_cast(n[3] AS INT) IS NULL) THEN 'bad_number'
        WHEN coalesce(n[len(layout)], -1) NOT BETWEEN 0 AND 253402300799 THEN 'bad_time'
    END AS reason
FROM laid_out
WHERE reason IS NOT NULL
