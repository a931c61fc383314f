WITH timed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM events
    WHERE ts IS NOT NULL AND event_type IS NOT NULL
)
SELECT date_trunc('hour', ts) AS window_start,
    date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, event_type, count(*) AS event_count,
    count(DISTINCT user_id) AS users, sum(value) FILTER (isfinite(value)) AS value_sum
FROM timed
GROUP BY ALL
