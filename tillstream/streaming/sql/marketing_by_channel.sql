WITH counted AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM marketing_events
    WHERE behavior <> 'Unistall' AND channel IS NOT NULL AND ts IS NOT NULL
),
windowed AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, ts)
            + unnest(generate_series(1, 360)) * INTERVAL 10 SECOND AS window_end
    FROM counted
)
SELECT window_end - INTERVAL 1 HOUR AS window_start, window_end, channel, behavior,
    count(*) AS event_count
FROM windowed
GROUP BY ALL
