WITH split AS (
    SELECT *, [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            FOR x IN string_split(line, ',')] AS f
    FROM landing_lines
    WHERE feed = 'order_events'
),
numbers AS (
    SELECT *, [if(regexp_full_match(x, '[+-]?[0-9]+'), try_cast(x AS BIGINT), NULL) FOR x IN f] AS n
    FROM split
),
landed AS (
    SELECT seq, n[1] AS order_id, f[2] AS event_type, nullif(f[3], '') AS tx_id,
        make_timestamp(n[4] * 1000000) AS ts
    FROM numbers
    WHERE n[1] IS NOT NULL AND n[4] BETWEEN 0 AND 253402300799
),
steps AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM order_events
    WHERE order_id IS NOT NULL AND ts IS NOT NULL
),
summaries AS (
    SELECT order_id, min(ts) FILTER (event_type = 'create') AS create_ts,
        min(ts) FILTER (event_type = 'pay') AS pay_ts,
        CASE
            WHEN pay_ts IS NULL THEN 'unpaid'
            WHEN create_ts IS NULL THEN 'missing_create'
            WHEN pay_ts < create_ts + INTERVAL 900 SECOND THEN 'paid'
            ELSE 'paid_late'
        END AS status
    FROM steps
    WHERE event_type IN ('create', 'pay')
    GROUP BY order_id
),
merged AS (
    SELECT order_id, min(ts) FILTER (event_type = 'create') AS create_ts,
        min(ts) FILTER (event_type = 'pay') AS pay_ts,
        CASE
            WHEN pay_ts IS NULL THEN 'unpaid'
            WHEN create_ts IS NULL THEN 'missing_create'
            WHEN pay_ts < create_ts + INTERVAL 900 SECOND THEN 'paid'
            ELSE 'paid_late'
        END AS status
    FROM (FROM steps UNION ALL FROM landed)
    WHERE event_type IN ('create', 'pay')
    GROUP BY order_id
)
SELECT merged.*, summaries.status AS previous_status
FROM merged
LEFT JOIN summaries USING (order_id)
