WITH attempts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM logins
    WHERE ts IS NOT NULL
),
clocked AS (
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM attempts
)
SELECT seq, user_id, ip, event_type, ts, clock - INTERVAL 5 SECOND AS watermark
FROM clocked
WHERE ts < watermark
