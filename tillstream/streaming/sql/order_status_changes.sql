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
verdicts AS (
    SELECT *, if(pay_ts IS NULL, create_ts + INTERVAL 900 SECOND, greatest(create_ts, pay_ts))
            AS verdict_ts
    FROM summaries
    UNION ALL
    SELECT order_id, create_ts, NULL, 'unpaid', create_ts + INTERVAL 900 SECOND
    FROM summaries
    WHERE pay_ts > create_ts + INTERVAL 910 SECOND
    UNION ALL
    SELECT order_id, NULL, pay_ts, 'missing_create', pay_ts
    FROM summaries
    WHERE create_ts > pay_ts + INTERVAL 10 SECOND
)
SELECT order_id, (row_number() OVER history)::INT AS revision, verdict_ts, status,
    lag(status) OVER history AS previous_status,
    CASE status
        WHEN 'paid' THEN 'payed successfully'
        WHEN 'paid_late' THEN 'payed but already timeout'
        WHEN 'unpaid' THEN 'already create but not pay'
        ELSE 'already payed but not found create log'
    END AS message,
    create_ts, pay_ts
FROM verdicts
WINDOW history AS (PARTITION BY order_id ORDER BY verdict_ts)
