WITH payments AS (
    SELECT seq AS pay_seq, order_id, tx_id, make_timestamp(epoch_us(ts)) AS pay_ts, event_type
    FROM order_events
    WHERE ts IS NOT NULL AND trim(tx_id, ' ') <> ''
),
notices AS (
    SELECT tx_id, pay_channel, make_timestamp(epoch_us(ts)) AS receipt_ts
    FROM receipts
    WHERE ts IS NOT NULL
)
SELECT order_id, count(DISTINCT p.tx_id) AS tx_count, count(DISTINCT r.tx_id) AS confirmed_count,
    min(pay_ts) AS first_pay_ts, max(pay_ts) AS last_pay_ts
FROM payments p
LEFT JOIN notices r
    ON p.tx_id = r.tx_id AND abs(epoch_us(receipt_ts) - epoch_us(pay_ts)) <= 5000000
WHERE event_type = 'pay' AND order_id IS NOT NULL
GROUP BY order_id
HAVING tx_count >= 2
