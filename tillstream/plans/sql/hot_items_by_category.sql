WITH views AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM user_behavior
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
),
windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts)
            + unnest(generate_series(1, 12)) * INTERVAL 5 MINUTE AS window_end
    FROM views
),
leaders AS (
    SELECT window_end, category_id, item_id, count(*) AS view_count,
        row_number() OVER (
            PARTITION BY category_id, window_end ORDER BY count(*) DESC, item_id
        )::INT AS rank
    FROM windowed
    GROUP BY window_end, category_id, item_id
    QUALIFY rank <= 3
)
SELECT window_end, category_id, rank, item_id, view_count FROM leaders
