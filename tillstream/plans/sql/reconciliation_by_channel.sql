WITH payments AS (
    SELECT seq AS pay_seq, order_id, tx_id, make_timestamp(epoch_us(ts)) AS pay_ts, event_type
    FROM order_events
    WHERE ts IS NOT NULL AND trim(tx_id, ' ') <> ''
),
notices AS (
    SELECT tx_id, pay_channel, make_timestamp(epoch_us(ts)) AS receipt_ts
    FROM receipts
    WHERE ts IS NOT NULL
),
gaps AS (
    SELECT *, (
            SELECT min(abs(epoch_us(receipt_ts) - epoch_us(pay_ts))) / 1000000
            FROM payments p
            WHERE p.tx_id = r.tx_id
        ) AS gap
    FROM notices r
)
SELECT receipt_ts::DATE AS receipt_day, coalesce(pay_channel, '') AS pay_channel,
    count(*) AS receipt_count, count(*) FILTER (gap <= 5) AS matched,
    count(*) FILTER (gap > 5) AS outside_tolerance, count(*) FILTER (gap IS NULL) AS no_payment,
    avg(gap) AS mean_gap_seconds
FROM gaps
GROUP BY ALL
