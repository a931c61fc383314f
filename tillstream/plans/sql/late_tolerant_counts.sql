WITH split AS (
    SELECT *, [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            FOR x IN string_split(line, ' ')] AS f
    FROM access_log
),
requests AS (
    SELECT seq, f[1] AS ip, f[2] AS user_id, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts,
        f[6] AS method, f[7] AS url
    FROM split
    WHERE strftime(ts, '%d/%m/%Y:%H:%M:%S') = f[4] AND f[7] <> ''
),
clocked AS (
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM requests
),
windowed AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, ts)
            + unnest(generate_series(1, 120)) * INTERVAL 5 SECOND AS window_end
    FROM clocked
),
judged AS (
    SELECT *, CASE
            WHEN clock >= window_end + INTERVAL 120 SECOND THEN 'dropped'
            WHEN clock >= window_end + INTERVAL 60 SECOND THEN 'late'
            ELSE 'on time'
        END AS fate
    FROM windowed
)
SELECT window_end, url, count(*) FILTER (fate = 'on time') AS first_count,
    count(*) FILTER (fate <> 'dropped') AS final_count,
    count(*) FILTER (fate = 'dropped') AS dropped
FROM judged
GROUP BY window_end, url
HAVING bool_or(fate <> 'on time')
