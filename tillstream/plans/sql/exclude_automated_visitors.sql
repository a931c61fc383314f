WITH views AS (
    SELECT user_id, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
        user_id IS NOT NULL
            AND count(DISTINCT hour(ts)) OVER (PARTITION BY user_id, ts::DATE) >= 20 AS automated
    FROM user_behavior
    WHERE behavior = 'pv' AND ts IS NOT NULL
)
SELECT window_end, count(*) FILTER (NOT automated) AS human_views,
    count(*) FILTER (automated) AS automated_views,
    count(DISTINCT user_id) FILTER (NOT automated) AS human_visitors,
    count(DISTINCT user_id) FILTER (automated) AS automated_visitors
FROM views
GROUP BY window_end
