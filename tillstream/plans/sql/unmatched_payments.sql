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
SELECT pay_seq, order_id, tx_id, pay_ts
FROM payments p
ANTI JOIN notices r
    ON p.tx_id = r.tx_id AND abs(epoch_us(receipt_ts) - epoch_us(pay_ts)) <= 5000000
