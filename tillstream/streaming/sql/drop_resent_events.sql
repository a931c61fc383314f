SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
FROM user_behavior
WHERE ts IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY user_id, item_id, category_id, behavior, ts)
