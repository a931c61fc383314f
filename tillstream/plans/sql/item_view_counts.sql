WITH views AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM user_behavior
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
),
windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts)
            + unnest(generate_series(1, 12)) * INTERVAL 5 MINUTE AS window_end
    FROM views
)
SELECT window_end, item_id, count(*) AS view_count FROM windowed GROUP BY ALL
