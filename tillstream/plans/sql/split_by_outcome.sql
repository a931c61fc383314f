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
SELECT if(status = 'paid', 'payed', 'timeout') AS output, order_id, status,
    CASE status
        WHEN 'paid' THEN 'payed successfully'
        WHEN 'paid_late' THEN 'payed but already timeout'
        WHEN 'unpaid' THEN 'already create but not pay'
        ELSE 'already payed but not found create log'
    END AS message
FROM summaries
