WITH attempts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM logins
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
pairs AS (
    SELECT seq, user_id, lag(ts) OVER earlier AS first_fail_ts, ts AS last_fail_ts
    FROM attempts
    WINDOW earlier AS (PARTITION BY user_id ORDER BY seq)
    QUALIFY event_type = 'fail' AND lag(event_type) OVER earlier = 'fail'
        AND ts < first_fail_ts + INTERVAL 2 SECOND
)
SELECT *, 'login fail in 2 seconds' AS message FROM pairs
