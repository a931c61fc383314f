WITH actions AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM user_behavior
    WHERE ts IS NOT NULL
),
clocked AS (
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM actions
)
SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
    count(*) FILTER (clock IS NULL OR clock < date_trunc('hour', ts) + INTERVAL 1 HOUR) AS counted,
    count(*) FILTER (clock >= date_trunc('hour', ts) + INTERVAL 1 HOUR) AS dropped,
    count(*) FILTER (ts < clock) AS out_of_order
FROM clocked
WHERE behavior = 'pv'
GROUP BY ALL
