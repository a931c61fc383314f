WITH views AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM user_behavior
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, count(DISTINCT user_id) AS visitors
FROM views
GROUP BY ALL
