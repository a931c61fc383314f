SELECT ts::DATE AS event_day, behavior, count(*) AS row_count, min(seq) AS first_seq,
    max(seq) AS last_seq, min(ts) AS first_ts, max(ts) AS last_ts
FROM user_behavior
WHERE ts IS NOT NULL AND behavior IS NOT NULL
GROUP BY ALL
