WITH tracked AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts)
    FROM marketing_events
    WHERE user_id <> '00000000-0000-0000-0000-000000000000'
        AND behavior IS NOT NULL AND channel IS NOT NULL AND ts IS NOT NULL
)
SELECT i.user_id, i.ts AS install_ts,
    first(c.channel ORDER BY c.ts DESC, c.channel) AS click_channel, max(c.ts) AS click_ts
FROM (FROM tracked WHERE behavior = 'Install') i
LEFT JOIN (FROM tracked WHERE behavior = 'Click') c
    ON c.user_id = i.user_id AND c.ts BETWEEN i.ts - INTERVAL 24 HOUR AND i.ts
GROUP BY i.user_id, i.ts
