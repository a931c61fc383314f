WITH clicks AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM ad_clicks
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
),
per_user AS (
    SELECT ts::DATE AS click_day, ad_id, user_id, count(*) AS n,
        max(count(*)) OVER (PARTITION BY click_day, user_id) AS most
    FROM clicks
    GROUP BY click_day, ad_id, user_id
)
SELECT click_day, ad_id, sum(n)::BIGINT AS total_clicks,
    sum(least(n, 100))::BIGINT AS billable_clicks, count(*) FILTER (n > 100) AS blacklisted_users,
    sum(if(most > 100, 0, n))::BIGINT AS clean_clicks
FROM per_user
GROUP BY ALL
