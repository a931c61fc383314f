WITH arrivals AS (
    SELECT 'user_behavior' AS feed, seq, epoch_us(ts) AS micros FROM user_behavior
    UNION ALL SELECT 'logins' AS feed, seq, epoch_us(ts) AS micros FROM logins
    UNION ALL SELECT 'ad_clicks' AS feed, seq, epoch_us(ts) AS micros FROM ad_clicks
    UNION ALL SELECT 'order_events' AS feed, seq, epoch_us(ts) AS micros FROM order_events
    UNION ALL SELECT unnest(['user_behavior', 'logins', 'ad_clicks', 'order_events']), NULL, NULL
),
lags AS (
    SELECT feed, max(micros) OVER (PARTITION BY feed ORDER BY seq) - micros AS behind,
        unnest([0, 5, 10, 60, 120, 900, 3600]) AS delay_seconds
    FROM arrivals
)
SELECT feed, delay_seconds, count(behind) AS row_count,
    count(*) FILTER (behind > delay_seconds * 1000000::BIGINT) AS late_rows
FROM lags
GROUP BY ALL
