WITH arrivals AS (
    SELECT 'user_behavior' AS feed, seq, ts FROM user_behavior
    UNION ALL SELECT 'logins', seq, ts FROM logins
    UNION ALL SELECT 'ad_clicks', seq, ts FROM ad_clicks
    UNION ALL SELECT 'order_events', seq, ts FROM order_events
),
placed AS (
    SELECT *, quantile_disc(ts, 0.5) OVER (
        PARTITION BY feed ORDER BY seq ROWS BETWEEN 50 PRECEDING AND 50 FOLLOWING) AS feed_ts
    FROM arrivals
    WHERE ts IS NOT NULL
)
SELECT *, if(ts > feed_ts, 'fast', 'slow') AS verdict
FROM placed
WHERE abs(epoch_us(ts) - epoch_us(feed_ts)) > 86400000000
