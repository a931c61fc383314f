WITH attempts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM logins
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
runs AS (
    SELECT *, count(*) FILTER (event_type IS DISTINCT FROM 'fail') OVER (
            PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS run
    FROM attempts
)
SELECT seq, user_id, ip, ts, count(*) OVER (PARTITION BY user_id, run) - 1 AS fail_count,
    if(ip IS NULL, NULL,
        row_number() OVER (PARTITION BY user_id, ip, event_type ORDER BY ts, seq) = 1) AS new_ip
FROM runs
QUALIFY event_type = 'success' AND fail_count >= 3
    AND ts <= lag(ts, 3) OVER (PARTITION BY user_id ORDER BY ts, seq) + INTERVAL 60 SECOND
