WITH views AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM user_behavior
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
),
steps AS (
    SELECT item_id, lead(item_id) OVER visit AS next_item_id, lead(ts) OVER visit - ts AS gap
    FROM views
    WINDOW visit AS (PARTITION BY user_id ORDER BY ts, seq)
)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, next_item_id)::INT AS rank,
    next_item_id, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS share
FROM steps
WHERE next_item_id <> item_id AND gap <= INTERVAL 30 MINUTE
GROUP BY item_id, next_item_id
QUALIFY rank <= 5
