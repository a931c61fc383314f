WITH actions AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM user_behavior
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
)
SELECT DISTINCT user_id, item_id, ts AS cart_ts, ts + INTERVAL 1 HOUR AS remind_ts
FROM actions cart
WHERE behavior = 'cart' AND NOT EXISTS (
    FROM actions buy
    WHERE buy.behavior = 'buy' AND buy.user_id = cart.user_id AND buy.item_id = cart.item_id
        AND buy.ts >= cart.ts AND buy.ts < cart.ts + INTERVAL 1 HOUR
)
