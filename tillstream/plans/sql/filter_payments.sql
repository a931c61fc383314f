WITH payments AS (
    SELECT seq AS pay_seq, order_id, tx_id, make_timestamp(epoch_us(ts)) AS pay_ts, event_type
    FROM order_events
    WHERE ts IS NOT NULL AND trim(tx_id, ' ') <> ''
)
SELECT pay_seq, order_id, tx_id, pay_ts FROM payments
