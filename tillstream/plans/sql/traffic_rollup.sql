WITH views AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM user_behavior
    WHERE behavior = 'pv' AND ts IS NOT NULL
),
grains AS (
    SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM views
)
SELECT grain, date_trunc(grain, ts)::TIMESTAMP AS period_start, count(*) AS page_views,
    count(DISTINCT user_id) AS visitors, count(DISTINCT item_id) AS items_viewed
FROM grains
GROUP BY ALL
