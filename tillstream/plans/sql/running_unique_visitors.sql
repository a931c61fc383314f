WITH views AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM user_behavior
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL
),
slots AS (
    SELECT seq, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
        list_reduce(
            [ascii(c)::BIGINT FOR c IN string_split(user_id::VARCHAR, '')],
            lambda slot, code: (61 * slot + code) % (1 << 29)
        ) AS slot
    FROM views
),
marked AS (
    SELECT *, seq = min(seq) OVER (PARTITION BY window_end, slot) AS is_first FROM slots
)
SELECT seq, window_end,
    count(*) FILTER (is_first) OVER (PARTITION BY window_end ORDER BY seq) AS visitors_so_far
FROM marked
