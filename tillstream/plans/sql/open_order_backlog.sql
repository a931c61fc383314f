WITH steps AS (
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
changes(kind, ts) AS (
    SELECT 'opened', create_ts FROM summaries WHERE create_ts IS NOT NULL
    UNION ALL
    SELECT 'paid', greatest(create_ts, pay_ts) FROM summaries WHERE status = 'paid'
    UNION ALL
    SELECT 'expired', create_ts + INTERVAL 900 SECOND
    FROM summaries
    WHERE status IN ('unpaid', 'paid_late')
)
SELECT date_trunc('minute', ts) AS minute_start, count(*) FILTER (kind = 'opened') AS opened,
    count(*) FILTER (kind = 'paid') AS paid, count(*) FILTER (kind = 'expired') AS expired,
    (sum(opened - paid - expired) OVER (ORDER BY minute_start))::BIGINT AS still_open
FROM changes
GROUP BY minute_start
