WITH actions AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM user_behavior
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS gap FROM actions
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
            OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit
    FROM gaps
)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS event_count,
    count(*) FILTER (behavior = 'pv') AS page_views, count(*) FILTER (behavior = 'buy') AS buys
FROM numbered
GROUP BY user_id, visit
