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
arrivals AS (
    SELECT window_end, url, count(*) AS requests,
        if(clock >= window_end, time_bucket(INTERVAL 30 SECOND, clock) + INTERVAL 30 SECOND,
            window_end) AS known_at
    FROM windowed
    GROUP BY ALL
),
counts AS (
    SELECT window_end, published_at, url, sum(requests)::BIGINT AS view_count
    FROM arrivals
    JOIN (SELECT DISTINCT window_end, known_at AS published_at FROM arrivals) USING (window_end)
    WHERE known_at <= published_at
    GROUP BY ALL
),
boards AS (
    SELECT window_end, published_at,
        list({'url': url, 'view_count': view_count} ORDER BY view_count DESC, url)[:5] AS board
    FROM counts
    GROUP BY ALL
),
changed AS (
    FROM boards
    QUALIFY board IS DISTINCT FROM lag(board) OVER (PARTITION BY window_end ORDER BY published_at)
)
SELECT window_end,
    (row_number() OVER (PARTITION BY window_end ORDER BY published_at) - 1)::INT AS revision,
    published_at, generate_subscripts(board, 1)::INT AS rank, unnest(board, recursive := true)
FROM changed
