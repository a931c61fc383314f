WITH views AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM user_behavior
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL
),
cohorts AS (
    SELECT user_id, min(ts)::DATE AS cohort_day,
        count(*) OVER (PARTITION BY min(ts)::DATE) AS cohort_size
    FROM views
    GROUP BY user_id
)
SELECT cohort_day, (ts::DATE - cohort_day)::INT AS day_offset,
    count(DISTINCT user_id) AS visitors, cohort_size, visitors / cohort_size AS retention
FROM views
JOIN cohorts USING (user_id)
GROUP BY cohort_day, day_offset, cohort_size
