WITH split AS (
    SELECT *, [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            FOR x IN string_split(line, ',')] AS f
    FROM landing_lines
    WHERE feed = 'ad_clicks'
),
numbers AS (
    SELECT *, [if(regexp_full_match(x, '[+-]?[0-9]+'), try_cast(x AS BIGINT), NULL) FOR x IN f] AS n
    FROM split
),
landed AS (
    SELECT seq, n[1] AS user_id, n[2] AS ad_id, f[3] AS province, f[4] AS city,
        make_timestamp(n[5] * 1000000) AS ts
    FROM numbers
    WHERE n[1] IS NOT NULL AND n[2] IS NOT NULL AND n[5] BETWEEN 0 AND 253402300799
)
SELECT * FROM landed
