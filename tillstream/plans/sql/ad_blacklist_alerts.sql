WITH clicks AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM ad_clicks
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, ts::DATE ORDER BY seq) AS number
    FROM clicks
)
SELECT user_id, ad_id, ts::DATE AS click_day, seq AS alert_seq, ts AS alert_ts,
    'Click over 100 times today.' AS message
FROM numbered
WHERE number = 101
