WITH views AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM user_behavior
    WHERE behavior = 'pv' AND ts IS NOT NULL
)
SELECT date_trunc('hour', ts) AS window_start,
    date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, count(*) AS page_views
FROM views
GROUP BY ALL
