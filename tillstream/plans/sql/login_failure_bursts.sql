WITH RECURSIVE attempts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM logins
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
runs AS (
    SELECT *, count(*) FILTER (event_type IS DISTINCT FROM 'fail') OVER (
            PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS run
    FROM attempts
),
periods(user_id, run, opened) AS (
    SELECT user_id, run, min(ts) FROM runs WHERE event_type = 'fail' GROUP BY ALL
    UNION ALL
    SELECT user_id, run, min(ts)
    FROM periods
    JOIN runs USING (user_id, run)
    WHERE event_type = 'fail' AND ts > opened + INTERVAL 2 SECOND
    GROUP BY ALL
)
SELECT user_id, opened AS first_fail_ts, max(ts) AS last_fail_ts, count(*) AS fail_count
FROM periods
JOIN runs USING (user_id, run)
WHERE ts BETWEEN opened AND opened + INTERVAL 2 SECOND
GROUP BY user_id, run, opened
HAVING fail_count >= 2 AND bool_and(event_type IS NOT DISTINCT FROM 'fail')
