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
steps AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM order_events
    WHERE order_id IS NOT NULL AND ts IS NOT NULL
),
summaries AS (
    SELECT order_id, min(ts) FILTER (event_type = 'create') AS create_ts,
        min(ts) FILTER (event_type = 'pay') AS pay_ts,
        CASE
            WHEN pay_ts IS NULL THEN 'unpaid'
            WHEN create_ts IS NULL THEN 'missing_create'
            WHEN pay_ts < create_ts + INTERVAL 900 SECOND THEN 'paid'
            ELSE 'paid_late'
        END AS status
    FROM steps
    WHERE event_type IN ('create', 'pay')
    GROUP BY order_id
),
raised(label, subject, ts) AS (
    SELECT 'login fail', user_id, last_fail_ts FROM pairs
    UNION ALL
    SELECT 'blacklist', user_id, ts FROM numbered WHERE number = 101
    UNION ALL
    SELECT 'timeout', order_id, create_ts + INTERVAL 900 SECOND
    FROM summaries
    WHERE status IN ('unpaid', 'paid_late')
)
SELECT label, ts::DATE AS alert_day, count(*) AS alerts, count(DISTINCT subject) AS subjects
FROM raised
GROUP BY ALL
