WITH attempts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM logins
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND ip <> ''
),
windowed AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, ts)
            + unnest(generate_series(1, 10)) * INTERVAL 1 MINUTE AS window_end
    FROM attempts
)
SELECT window_end, ip, count(*) AS attempts, count(*) FILTER (event_type = 'fail') AS failures,
    count(DISTINCT user_id) FILTER (event_type = 'fail') AS failed_users
FROM windowed
GROUP BY window_end, ip
HAVING failed_users >= 10 AND 2 * failures > count(*)
