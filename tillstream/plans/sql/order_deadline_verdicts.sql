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
)
SELECT order_id, create_ts + INTERVAL 900 SECOND AS verdict_ts,
    if(s.status = 'paid', 'paid', 'timeout') AS status,
    if(s.status = 'paid', 'order payed successfully', 'order timeout') AS message
FROM summaries s
WHERE create_ts IS NOT NULL
