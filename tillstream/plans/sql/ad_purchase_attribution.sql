WITH clicks AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM ad_clicks
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, ts::DATE ORDER BY seq) AS number
    FROM clicks
),
passed AS (
    SELECT * EXCLUDE (number) FROM numbered WHERE number <= 100
),
buys AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM user_behavior
    WHERE behavior = 'buy' AND item_id IS NOT NULL
),
credited AS (
    SELECT b.user_id, first(c.ad_id ORDER BY c.ts DESC, c.seq DESC) AS ad_id
    FROM buys b
    JOIN passed c ON c.user_id = b.user_id AND c.ts BETWEEN b.ts - INTERVAL 24 HOUR AND b.ts
    GROUP BY b.user_id, b.item_id, b.ts
)
SELECT ad_id, click_count, count(user_id) AS purchases, count(DISTINCT user_id) AS buyers
FROM (SELECT ad_id, count(*) AS click_count FROM passed GROUP BY ad_id)
LEFT JOIN credited USING (ad_id)
GROUP BY ALL
