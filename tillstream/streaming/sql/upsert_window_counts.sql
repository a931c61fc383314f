WITH split AS (
    SELECT *, [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            FOR x IN string_split(line, ',')] AS f
    FROM landing_lines
    WHERE feed = 'user_behavior'
),
numbers AS (
    SELECT *, [if(regexp_full_match(x, '[+-]?[0-9]+'), try_cast(x AS BIGINT), NULL) FOR x IN f] AS n
    FROM split
),
landed AS (
    SELECT seq, n[1] AS user_id, n[2] AS item_id, n[3]::INT AS category_id, f[4] AS behavior,
        make_timestamp(n[5] * 1000000) AS ts
    FROM numbers
    WHERE n[1] IS NOT NULL AND n[2] IS NOT NULL AND try_cast(n[3] AS INT) IS NOT NULL
        AND n[5] BETWEEN 0 AND 253402300799
),
views AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM user_behavior
    WHERE behavior = 'pv' AND ts IS NOT NULL
),
merged AS (
    SELECT user_id, ts, false AS is_new FROM views
    UNION ALL
    SELECT user_id, ts, true FROM landed WHERE behavior = 'pv'
)
SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, count(*) AS page_views,
    count(DISTINCT user_id) AS visitors,
    CASE
        WHEN bool_and(is_new) THEN 'inserted'
        WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM merged
GROUP BY ALL
