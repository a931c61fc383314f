WITH views AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM user_behavior
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
),
hourly AS (
    SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, item_id, count(*) AS view_count
    FROM views
    GROUP BY ALL
),
gains AS (
    SELECT h.*, coalesce(p.view_count, 0) AS previous_count, h.view_count - previous_count AS gain
    FROM hourly h
    LEFT JOIN hourly p ON p.item_id = h.item_id AND p.window_end = h.window_end - INTERVAL 1 HOUR
)
SELECT window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id)::INT AS rank,
    item_id, view_count, previous_count, gain
FROM gains
WHERE gain > 0
QUALIFY rank <= 10
