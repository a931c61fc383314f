WITH timed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM events
    WHERE ts IS NOT NULL AND event_type IS NOT NULL
),
windowed AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, ts)
            - unnest([0, 1, 2]) * INTERVAL 10 MINUTE AS window_start
    FROM timed
)
SELECT window_start, window_start + INTERVAL 25 MINUTE AS window_end, event_type,
    count(*) AS event_count
FROM windowed
WHERE ts < window_end
GROUP BY ALL
