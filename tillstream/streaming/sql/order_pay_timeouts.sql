WITH steps AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM order_events
    WHERE order_id IS NOT NULL AND ts IS NOT NULL
)
SELECT c.seq AS create_seq, c.order_id, c.ts AS create_ts, min(p.ts) AS pay_ts,
    if(pay_ts IS NULL, 'timeout', 'paid') AS status,
    if(pay_ts IS NULL, 'timeout', 'payed Sucessful') AS message
FROM (FROM steps WHERE event_type = 'create') c
LEFT JOIN (FROM steps WHERE event_type = 'pay') p
    ON p.order_id = c.order_id AND (p.ts, p.seq) > (c.ts, c.seq)
        AND p.ts < c.ts + INTERVAL 900 SECOND
GROUP BY c.seq, c.order_id, c.ts
