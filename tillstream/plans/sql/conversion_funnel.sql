WITH actions AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM user_behavior
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
),
viewing AS (
    SELECT *, min(ts) FILTER (behavior = 'pv')
            OVER (PARTITION BY user_id, item_id, category_id) AS viewing_ts
    FROM actions
),
interest AS (
    SELECT *, min(ts) FILTER (behavior IN ('cart', 'fav') AND ts >= viewing_ts)
            OVER (PARTITION BY user_id, item_id, category_id) AS interest_ts
    FROM viewing
),
purchase AS (
    SELECT *, min(ts) FILTER (behavior = 'buy' AND ts >= interest_ts)
            OVER (PARTITION BY user_id, item_id, category_id) AS purchase_ts
    FROM interest
),
journeys AS (
    SELECT DISTINCT user_id, item_id, category_id, interest_ts, purchase_ts
    FROM purchase
    WHERE viewing_ts IS NOT NULL
)
SELECT category_id, count(*) AS viewed, count(interest_ts) AS interested,
    count(purchase_ts) AS bought, bought / viewed AS conversion
FROM journeys
GROUP BY category_id
