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
windowed AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, ts)
            + unnest(generate_series(1, 720)) * INTERVAL 5 SECOND AS window_end
    FROM passed
)
SELECT window_end, province, count(*) AS click_count
FROM windowed
WHERE province IS NOT NULL
GROUP BY ALL
