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
)
SELECT window_end,
    repeat('=', 36) || chr(10)
    || '时间：' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
    || string_agg(
        'No' || rank || ':  商品ID=' || item_id || '  浏览量=' || view_count || chr(10),
        '' ORDER BY rank
    )
    || repeat('=', 36) || chr(10) || chr(10) AS report
FROM leaders
GROUP BY window_end
