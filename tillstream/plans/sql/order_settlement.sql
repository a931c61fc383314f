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
payments AS (
    SELECT seq AS pay_seq, order_id, tx_id, make_timestamp(epoch_us(ts)) AS pay_ts, event_type
    FROM order_events
    WHERE ts IS NOT NULL AND trim(tx_id, ' ') <> ''
),
notices AS (
    SELECT tx_id, pay_channel, make_timestamp(epoch_us(ts)) AS receipt_ts
    FROM receipts
    WHERE ts IS NOT NULL
),
confirmed AS (
    SELECT order_id, min(receipt_ts) AS receipt_ts
    FROM payments p
    JOIN notices r
        ON p.tx_id = r.tx_id AND abs(epoch_us(receipt_ts) - epoch_us(pay_ts)) <= 5000000
    WHERE event_type = 'pay'
    GROUP BY order_id
)
SELECT *,
    CASE
        WHEN status = 'unpaid' THEN 'nothing_paid'
        WHEN receipt_ts IS NULL THEN 'no_receipt'
        WHEN status = 'paid' THEN 'settled'
        ELSE 'review'
    END AS settlement
FROM summaries
LEFT JOIN confirmed USING (order_id)
