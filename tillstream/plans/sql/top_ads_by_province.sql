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
)
SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, province,
    row_number() OVER (
        PARTITION BY window_end, province ORDER BY count(*) DESC, ad_id
    )::INT AS rank,
    ad_id, count(*) AS click_count, count(DISTINCT user_id) AS users
FROM passed
WHERE province IS NOT NULL
GROUP BY window_end, province, ad_id
QUALIFY rank <= 3
