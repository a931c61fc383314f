WITH attempts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM logins
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
pairs AS (
    SELECT seq, user_id, lag(ts) OVER earlier AS first_fail_ts, ts AS last_fail_ts
    FROM attempts
    WINDOW earlier AS (PARTITION BY user_id ORDER BY ts, seq)
    QUALIFY event_type = 'fail' AND lag(event_type) OVER earlier = 'fail'
        AND ts < first_fail_ts + INTERVAL 2 SECOND
),
clicks AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM ad_clicks
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, ts::DATE ORDER BY seq) AS number
    FROM clicks
),
raised(label, user_id, ts) AS (
    SELECT 'login fail', user_id, last_fail_ts FROM pairs
    UNION ALL
    SELECT 'blacklist', user_id, ts FROM numbered WHERE number = 101
),
users AS (
    SELECT user_id, count(*) FILTER (label = 'login fail') AS login_alerts,
        count(*) FILTER (label = 'blacklist') AS blacklist_alerts, min(ts) AS first_alert_ts
    FROM raised
    GROUP BY user_id
),
buys AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM user_behavior
    WHERE behavior = 'buy'
)
SELECT users.*, count(*) FILTER (buys.ts >= first_alert_ts) AS later_buys
FROM users
LEFT JOIN buys USING (user_id)
GROUP BY ALL
