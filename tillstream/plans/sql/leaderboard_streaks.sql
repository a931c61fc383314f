WITH views AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM user_behavior
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
),
windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts)
            + unnest(generate_series(1, 12)) * INTERVAL 5 MINUTE AS window_end
    FROM views
),
leaders AS (
    SELECT window_end, item_id, count(*) AS view_count,
        row_number() OVER (
            PARTITION BY window_end ORDER BY count(*) DESC, item_id
        )::INT AS rank
    FROM windowed
    GROUP BY window_end, item_id
    QUALIFY rank <= 3
),
streaks AS (
    SELECT *, window_end - INTERVAL 5 MINUTE
            * row_number() OVER (PARTITION BY item_id ORDER BY window_end) AS streak
    FROM leaders
)
SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
    count(*) AS window_count, min(rank) AS best_rank, max(view_count) AS peak_views
FROM streaks
GROUP BY item_id, streak
